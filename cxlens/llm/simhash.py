"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` bits of each other agree on at least one of
``max_bits + 1`` segments, so Spark brings those with an equal segment
together.  There they are sorted by Gray rank, which puts similar patterns
side by side, and runs of them form the nodes of a tree.  A node keeps the
bits that all its members share.  Two nodes whose shared bits differ in more
places than allowed are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.components import connected_components, in_blocks, unite
from cxlens.session import checkpoint_root

FANOUT = 8  #: children of a tree node


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes.

    Shingles are runs of words, repeats included, with A-Z in lower case; a
    shorter text is one shingle, and one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number; null counts as empty."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return column(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ by one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """A hierarchical index over fingerprints that come in groups.

    Level 0 holds the fingerprints by group and Gray rank.  A node of the next
    level covers up to eight of a group; the top has one node per group.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort((gray_rank(prints), groups))
        group, pattern = groups[self.order], prints[self.order]
        self.levels = [(pattern, np.full(len(pattern), ~np.uint64(0)), None, None)]
        ones, zeros = pattern, ~pattern
        while True:
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            if len(first) == len(group):
                break
            sizes = np.diff(np.append(first, len(group)))
            within = np.arange(len(group)) - np.repeat(first, sizes)
            starts = np.flatnonzero(within % FANOUT == 0)
            ones = np.bitwise_and.reduceat(ones, starts)
            zeros = np.bitwise_and.reduceat(zeros, starts)
            self.levels.append((ones, ones | zeros, starts, np.diff(np.append(starts, len(group)))))
            group = group[starts]

    def near(self, max_bits: int, slice_pairs: int = 16384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of input rows of a group that differ in ``max_bits`` bits at most."""
        top = np.arange(len(self.levels[-1][0]))
        waiting = [(len(self.levels) - 1, top, top)]
        grid = np.arange(FANOUT * FANOUT)
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > slice_pairs:
                waiting += [(level, a[i:i + slice_pairs], b[i:i + slice_pairs]) for i in range(0, len(a), slice_pairs)]
                continue
            if not level:
                apart = a != b
                yield self.order[a[apart]], self.order[b[apart]]
                continue
            starts, sizes = self.levels[level][2:]
            x, y = grid // FANOUT, grid % FANOUT
            there = (x < sizes[a][:, None]) & (y < sizes[b][:, None]) & ((a != b)[:, None] | (x <= y))
            a, b = (starts[a][:, None] + x)[there], (starts[b][:, None] + y)[there]
            pattern, shared = self.levels[level - 1][:2]
            close = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= max_bits
            waiting.append((level - 1, a[close], b[close]))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold whole groups, from rows sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            column = table.column(key).to_numpy()
            last &= column == column[-1]
        cut = int(np.argmax(last))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _links(points: DataFrame, max_bits: int, block_rows: int) -> DataFrame:
    """Edges that connect all fingerprints within ``max_bits`` of each other."""
    width = -(-64 // (max_bits + 1))
    segments = [F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1)
                .bitwiseOR(F.lit(k << width)) for k in range(max_bits + 1)]
    members = in_blocks(points.withColumn("bucket", F.explode(F.array(*segments))), "fingerprint", block_rows)
    keys = ["bucket", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, keys, 50_000):
            columns = [table.column(k).to_numpy() for k in keys]
            groups = np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0))
            root = np.arange(len(groups))
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            for a, b in GrayTree(groups, prints).near(max_bits):
                root = unite(root, a, b)
            ids, linked = prints.view(np.int64), np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return (members.select(*keys, "fingerprint").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                   block_rows: int = 65536) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents link if their fingerprints differ in ``max_bits`` bits at most;
    component_id is the smallest doc_id that links lead to, the row's own
    included.  Texts without words share fingerprint zero.  Repeated rows are
    returned each, a row without doc_id links nothing and has no component,
    and other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(docs["doc_id"].cast("long"),
                         fingerprint(docs["text"], shingle_words).alias("fingerprint")).checkpoint()
    points = (prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
              .checkpoint())
    linked = (connected_components(_links(points, max_bits, block_rows))
              .withColumnRenamed("node", "fingerprint").join(points, "fingerprint").checkpoint())
    least = linked.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    named = (points.join(linked.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")).checkpoint())
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.expr("if(doc_id is null, null, component_id)").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller doc_id.

    Groups are those of ``simhash_groups``; a row without doc_id stays.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")
