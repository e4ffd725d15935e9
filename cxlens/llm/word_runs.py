"""Runs of words that recur in a corpus, wherever they stand in a line or a text.

Every stretch of ``least_words`` words is a window, and each window has an
anchor: the least hash among the shorter runs of words in it.  Equal windows
have equal anchors, and neighbours mostly share one, so anchors are few.  Only
windows whose anchor recurs are compared, which finds all repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.lines import row_key

FACTOR = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18
WORD = re.compile(rb"\S+")
IN_WORD = np.array([not bytes([k]).isspace() for k in range(256)])
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)[[ord(chr(k).lower()) if k < 128 else k for k in range(256)]]


@lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    """The first powers of FACTOR and, in a second row, of its inverse."""
    steps = np.full((2, 1 << bits), [[FACTOR], [pow(FACTOR, -1, 1 << 64)]], dtype=np.uint64)
    steps[:, 0] = 1
    return np.cumprod(steps, axis=1, out=steps)


def _powers_for(count: int) -> np.ndarray:
    return _powers(max(BLOCK_BYTES.bit_length(), count.bit_length()))


def _sums(numbers: np.ndarray) -> np.ndarray:
    """Sums of the numbers so far, each times a power of its place."""
    sums = np.zeros(len(numbers) + 1, dtype=np.uint64)
    np.cumsum(numbers * _powers_for(len(numbers))[0, :len(numbers)], out=sums[1:])
    return sums


def _mixed(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint64(32))) * np.uint64(FACTOR)


class HashedWords:
    """Hashes of the words, A-Z in lower case, of some texts, and of all runs of a number of words.

    ``letters`` holds the UTF-8 bytes of all texts, ``ends`` the place of the
    first and after each.  Words count on from text to text: ``bounds`` are the
    numbers of the first word of each text and after the last, ``lines`` those
    after each line.  Differences of sums over the letters, or words, so far
    give the hash of any run of them.
    """

    def __init__(self, letters: np.ndarray, ends: np.ndarray):
        inside = IN_WORD[letters]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = ends[ends < len(letters)]
        opens[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= opens[1:] | ~inside[1:]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.numbers = np.empty(len(starts), dtype=np.uint64)
        first = 0
        while first < len(starts):  # once, but for a text larger than a block
            origin = starts[first]
            after = max(first + 1, int(np.searchsorted(stops, origin + BLOCK_BYTES, side="right")))
            own, sums = slice(first, after), _sums(LETTERS[letters[origin:stops[after - 1]]])
            begin = starts[own] - origin
            self.numbers[own] = _mixed(_mixed((sums[stops[own] - origin] - sums[begin]) * _powers_for(len(sums))[1, begin]))
            first = after
        self.sums = _sums(self.numbers)
        self.bounds = np.searchsorted(starts, ends)
        self.lines = np.sort(np.searchsorted(starts, np.concatenate([np.flatnonzero(letters == ord("\n")), ends[1:]])))

    def runs(self, width: int) -> np.ndarray:
        """One hash for each run of ``width`` words, those that go on into the next text included."""
        count = max(0, len(self.sums) - width)
        return _mixed((self.sums[width:] - self.sums[:count]) * _powers_for(count)[1, :count])

    def texts_of(self, words: np.ndarray) -> np.ndarray:
        """The text that each of ``words`` is in."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def whole(self, width: int) -> np.ndarray:
        """The first words of all runs of ``width`` words within one text."""
        room = np.maximum(0, np.diff(self.bounds) - width + 1)
        return np.arange(room.sum()) + np.repeat(self.bounds[:-1] - np.cumsum(room) + room, room)


def hashed_words(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, HashedWords]]:
    """The words of all texts (null: none), by blocks of whole texts, each with the number of its first text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, letters = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    letters = np.frombuffer(letters or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1)
        yield first, HashedWords(letters[ends[first]:ends[after]], ends[first:after + 1] - ends[first])
        first = after


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def key_filter(keys: DataFrame) -> Broadcast:
    """A bit map of the long column ``key``; see maybe_in.

    It has 16 bits or more for each key, up to 64 MB.
    """
    bits = min(29, max(16, (16 * keys.count()).bit_length()))
    places = keys.select(F.col("key").bitwiseAND((1 << bits) - 1).alias("place"))
    filled = places.groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    found = np.zeros(1 << (bits - 6), dtype=np.int64)
    found[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(found.view(np.uint64))


def maybe_in(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys (unsigned) that the bit map was not made from."""
    place = keys & np.uint64(64 * len(found) - 1)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _anchors(words: HashedWords, least_words: int) -> np.ndarray:
    """The anchor of every window."""
    width = -(-least_words // 3)
    return sliding_least(words.runs(width), least_words - width + 1)


def _recurring_anchors(docs: DataFrame, least_words: int) -> DataFrame:
    """Anchors (key) that windows apart from each other share."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in hashed_words(batch.column(0)):
                at = words.whole(least_words)
                if len(at):
                    anchors = _anchors(words, least_words)[at]
                    starts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)]))
                    lengths = np.diff(starts, append=len(anchors))
                    found = np.repeat(anchors[starts], 1 + (lengths >= least_words))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(find, "key long").groupBy("key").count().filter("count > 1").select("key")


def _apart(windows: np.ndarray, at: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and stop of the windows at ``at``; equal ones that overlap become one."""
    order = np.argsort(windows, kind="stable")
    windows, at = windows[order], at[order]
    apart = (windows[1:] != windows[:-1]) | (at[1:] - at[:-1] >= least_words)
    first, last = np.concatenate([[True], apart]), np.concatenate([apart, [True]])
    order = np.argsort(at[first])
    return windows[first][order], at[first][order], at[last][order] + least_words


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """row (see row_key), start and stop of words that repeat an earlier run of ``least_words`` or more.

    Earlier means a smaller doc_id, a null one coming first, or a smaller place
    in the same text.  Repeats that overlap, as of one word over and over,
    count as one run.
    """
    recurring = key_filter(_recurring_anchors(docs, least_words).checkpoint())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hashed_words(batch.column(2)):
                at = words.whole(least_words)
                if len(at):
                    at = at[maybe_in(recurring.value, _anchors(words, least_words)[at])]
                if len(at):
                    windows, starts, stops = _apart(words.runs(least_words)[at], at, least_words)
                    own = words.texts_of(starts)
                    places, before = pa.array(first + own), words.bounds[own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows.view(np.int64)), batch.column(0).take(places), batch.column(1).take(places),
                         pa.array((starts - before).astype(np.int32)), pa.array((stops - before).astype(np.int32))],
                        ["window", "doc_id", "row", "start", "stop"])

    windows = docs.select(docs["doc_id"].cast("long"), row_key(docs), docs["text"]).mapInArrow(
        find, "window long, doc_id long, row long, start int, stop int").checkpoint()
    place = F.struct("doc_id", "row", "start")
    first = (windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    return windows.join(first, "window").filter(place > F.col("first")).select("row", "start", "stop")


def without_words(text: str, starts: np.ndarray, stops: np.ndarray) -> tuple[str, int]:
    """``text`` without the words from each start to before its stop, and how many lines that changes.

    A line that loses all words goes, and so does a blank line amid a run.
    """
    lines = text.encode().split(b"\n")
    size = int(stops.max()) + 1
    gone, amid = (np.cumsum(np.bincount(starts + k, minlength=size) - np.bincount(stops, minlength=size)) > 0 for k in (0, 1))
    kept, changed, n = [], 0, 0
    for line in lines:
        words = [m.span() for m in WORD.finditer(line)]
        lost = gone[n:n + len(words)].tolist()
        lost += [False] * (len(words) - len(lost))
        if not words and n < size and amid[n] or words and all(lost):
            changed += 1
        elif any(lost):
            changed += 1
            first = lost.index(False)
            parts = [line[:words[0][0]], line[slice(*words[first])]]
            parts += [line[words[k - 1][1]:words[k][1]] for k in range(first + 1, len(words)) if not lost[k]]
            kept.append(b"".join([*parts, line[words[-1][1]:]]))
        else:
            kept.append(line)
        n += len(words)
    return b"\n".join(kept).decode(), changed


def remove_runs(docs: DataFrame, runs: DataFrame, folder: str | None = None) -> DataFrame:
    """The rows of ``docs`` without the words of ``runs`` (row, start, stop).

    n_removed_lines counts the lines that went or lost words.  Other texts stay
    as they are, and but for a few they are not shuffled: a bit map tells which
    rows have runs.  Only the rows that may change are written to ``folder``, if given.
    """

    @F.pandas_udf("text string, changed int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if own is None else without_words(text, own >> 32, own & 0xFFFFFFFF)
                             for text, own in zip(texts, runs)], columns=["text", "changed"])

    @F.pandas_udf("boolean")
    def may_change(rows: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(found.value, rows.to_numpy().view(np.uint64)))

    marked = (runs.groupBy("row").agg(F.collect_set(F.expr("shiftleft(bigint(start), 32) | stop")).alias("runs"))
              .checkpoint())
    found = key_filter(marked.select(F.col("row").alias("key")))
    keyed = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    joined = keyed.filter(may_change("row")).join(marked, "row", "left")
    done = joined.select("doc", "runs", cut(F.when(F.col("runs").isNotNull(), F.col("doc.text")), "runs").alias("cut"))
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.col("cut.text")).alias("text")
    own = [c for c in docs.columns if c != "n_removed_lines"]
    done = done.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in own], F.col("cut.changed").alias("n_removed_lines"))
    if folder:
        done.write.parquet(folder)
        done = docs.sparkSession.read.parquet(folder)
    return keyed.filter(~may_change("row")).select(*[F.col("doc")[c].alias(c) for c in own], F.lit(0).alias("n_removed_lines")).union(done)
