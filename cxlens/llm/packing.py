"""Packing documents into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are no more of them than a
sequence has tokens.  So the plan is made on the driver from the number of
pieces of each length, a table whose size does not grow with the corpus: it
says how often to combine which lengths.  Every piece then finds its place
from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.llm.encoders import encode, load_encoding, safe_parts
from cxlens.session import checkpoint_root


class _Lengths:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths at hand with this sum, the most uneven ones; () if there are none."""
        small = np.flatnonzero(self.left[:total // 2 + 1])
        small = small[self.left[total - small] > 0]
        if len(small) and small[-1] * 2 == total and self.left[small[-1]] < 2:
            small = small[:-1]
        return (total - int(small[0]), int(small[0])) if len(small) else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths at hand that fill the gap exactly; () if there are none."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        for a in np.flatnonzero(self.left[:gap])[::-1].tolist():
            self.left[a] -= 1
            found = self.pair(gap - a)
            self.left[a] += 1
            if found:
                return (a, *found)
        return ()

    def take(self, lengths: tuple[int, ...], most: int) -> int:
        """Removes the combination as often as it is at hand, ``most`` times at most."""
        times = min(most, *(int(self.left[x]) // lengths.count(x) for x in lengths))
        for x in lengths:
            self.left[x] -= times
        return times


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences it fills.

    Goes from the longest length down.  A gap is closed by one, two or three
    lengths that fill it exactly, as often as they are at hand.  If there are
    none, the longest length that fits goes in and the smaller gap is next.
    """
    lengths, plan = _Lengths(counts, capacity), []
    for longest in range(capacity, 0, -1):
        while n := int(lengths.left[longest]):
            n = lengths.take((longest,), -(-n // (capacity // longest)))
            gaps = [((longest,), capacity - longest, n)]
            while gaps:
                held, gap, n = gaps.pop()
                fits = np.flatnonzero(lengths.left[:gap + 1])
                if not len(fits):
                    plan.append((held, n))
                    continue
                exact = lengths.exact(gap)
                more = exact or (int(fits[-1]),)
                times = lengths.take(more, n)
                if times < n:
                    gaps.append((held, gap, n - times))
                if exact:
                    plan.append((held + more, times))
                else:
                    gaps.append((held + more, gap - more[0], times))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens, ended by ``end_id``, as pieces of at most ``capacity``.

    Only the first piece of a document may be shorter.  Returns doc_id,
    piece, start, length and the CRC-32 of the piece's ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                parts = [encode(encoding, p) for p in safe_parts(text.as_py() or "", 1_000_000)]
                ids = np.concatenate([*parts, [end_id]]).astype("<u4")
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            if rows:
                doc_ids, pieces, starts, sizes, sums = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _ranked(pieces: DataFrame, shares: int) -> DataFrame:
    """Adds each piece's rank from 0 among the pieces of its length.

    A length may hold a large part of all pieces.  So each length is dealt
    into shares that are numbered separately, and a share's numbers start
    where the one before it ends.
    """
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.rand(7)), F.lit(shares)))
    dealt = dealt.checkpoint()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "share"])
            .withColumn("rank", F.col("first") + F.col("own")).drop("share", "own", "first"))


def _placed(plan: list[tuple[tuple[int, ...], int]]) -> Column:
    """sequence_id and offset of a piece from its length and rank."""
    slots, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    slots.sort()
    length, first, base, offset = (np.array(x, dtype=np.int64) for x in zip(*slots)) if slots else [np.zeros(0, np.int64)] * 4
    keys = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": base[at] + ranks.to_numpy() - first[at], "offset": offset[at]})

    return place("length", "rank")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                     shares: int = 256) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    Columns: doc_id, piece, start (tokens of the document before it), length,
    ids_crc32, sequence_id, and offset within the sequence.  Each document is
    its tokens and then ``end_id``; null and empty texts are the end token
    alone.  Repeated rows are packed each, and an empty table gives no rows.
    Which of several pieces of equal length goes where is arbitrary.
    """
    checkpoint_root(docs.sparkSession)
    ranked = _ranked(token_pieces(docs, tokenizer, capacity, end_id), shares)
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    return (ranked.withColumn("place", _placed(packing_plan(counts, capacity)))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
