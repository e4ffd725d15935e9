"""Removing long passages that recur, word for word or nearly, across a corpus.

Runs of words that recur exactly are found wherever they stand (see
word_runs).  For those that recur nearly, a passage is a line of many words,
or a run of short lines that has as many.  MinHash signatures of its word
shingles are cut into bands, and passages that collide in a band meet in a task, which
verifies the exact Jaccard similarity of their shingles.  Of every component
of similar passages the first occurrence stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.components import connected_components, in_blocks, unite
from cxlens.llm.lines import row_key
from cxlens.llm.word_runs import HashedWords, hashed_words, key_filter, maybe_in, remove_runs, repeated_runs
from cxlens.session import checkpoint_root, state_folder


def long_passages(words: HashedWords, least_words: int) -> np.ndarray:
    """Numbers of the first word and after the last of every passage of enough words.

    A long line is a passage by itself.  Shorter lines gather until they have
    enough words; a long or blank line or the end of a text ends the run, so that
    a passage is cut the same way wherever it stands between such lines.
    """
    found = []
    start = before = 0
    ends = np.sort(np.concatenate([words.lines, words.bounds]))  # a text's end also stands for a blank line
    for end in ends.tolist():
        if end == before:
            start = end
        elif end - before >= least_words:
            found.append((before, end))
            start = end
        elif end - start >= least_words:
            found.append((start, end))
            start = end
        before = end
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def passage_keys(words: HashedWords, places: np.ndarray) -> np.ndarray:
    """Tells passages apart by their words."""
    return np.array([xxhash.xxh64_intdigest(words.numbers[start:stop]) for start, stop in places.tolist()], dtype=np.uint64)


def shingles(words: HashedWords, shingle_words: int) -> np.ndarray:
    """A 32-bit hash of the shingle that starts at each word."""
    return (words.runs(shingle_words) >> np.uint64(32)).astype(np.uint32)


class BandedMinHash:
    """Band keys of sets: sets of Jaccard similarity s share one with chance 1 - (1 - s^rows)^bands."""

    def __init__(self, bands: int, rows: int):
        self.factors, self.terms = np.random.default_rng(11).integers(1, 1 << 32, size=(2, bands, rows), dtype=np.uint32)
        self.factors |= np.uint32(1)

    def keys(self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A row of keys for each set; sets are stretches of ``hashes`` that follow each other."""
        cuts = np.stack([starts, stops], axis=1).ravel()
        mixed = np.empty(len(hashes) + 1, dtype=np.uint32)  # one more, as a cut may lie at the end
        keys = np.empty((len(starts), len(self.factors)), dtype=np.uint64)
        for band, (factors, terms) in enumerate(zip(self.factors, self.terms)):
            key = np.full(len(starts), band, dtype=np.uint64)
            for factor, term in zip(factors, terms):
                np.multiply(hashes, factor, out=mixed[:-1])
                mixed[:-1] += term
                key = (key ^ np.minimum.reduceat(mixed, cuts)[::2]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys[:, band] = key
        return keys.view(np.int64)


def similar_sets(sets: list[np.ndarray], least_similarity: float) -> np.ndarray:
    """For every set, the first one of its component; similar sets are linked.

    An index from each element to the sets that hold it gives the exact size of
    every intersection, so only sets with a common element are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(elements, kind="stable")
    holders, bounds = owners[order], np.searchsorted(elements[order], np.arange(elements.max() + 2))
    root, start = np.arange(len(sets)), 0
    for k, size in enumerate(sizes.tolist()):
        own = elements[start:start + size]
        start += size
        common = np.bincount(np.concatenate([holders[bounds[e]:bounds[e + 1]] for e in own]), minlength=len(sets))
        similar = np.flatnonzero(common >= least_similarity * (sizes + size - common))
        root = unite(root, np.full(len(similar), k), similar)
    return root


def _passages(docs: DataFrame, shingle_words: int, least_words: int, bands: int, rows: int) -> DataFrame:
    """Every passage: its place, a key of its words and band keys."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = BandedMinHash(bands, rows)
        for batch in batches:
            for first, words in hashed_words(batch.column(2)):
                places = long_passages(words, max(least_words, shingle_words))
                if len(places):
                    starts, stops = places.T
                    own = words.texts_of(starts)
                    texts, before = pa.array(first + own), words.bounds[own]
                    banded = minhash.keys(shingles(words, shingle_words), starts, stops - shingle_words + 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(texts), batch.column(1).take(texts),
                         pa.array((starts - before).astype(np.int32)), pa.array((stops - before).astype(np.int32)),
                         pa.array(passage_keys(words, places).view(np.int64)),
                         pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * bands, banded.ravel())],
                        ["doc_id", "row", "start", "stop", "passage", "bands"])

    return docs.select(docs["doc_id"].cast("long"), row_key(docs), docs["text"]).mapInArrow(
        find, "doc_id long, row long, start int, stop int, passage long, bands array<long>")


def _shingle_sets(docs: DataFrame, needed: DataFrame, shingle_words: int, least_words: int) -> DataFrame:
    """passage and the hashes of its shingles, for the passages in ``needed``."""
    wanted = key_filter(needed.select(F.col("passage").alias("key")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for _, words in hashed_words(batch.column(0)):
                places = long_passages(words, max(least_words, shingle_words))
                keys = passage_keys(words, places)
                hashes = shingles(words, shingle_words)
                for k in np.flatnonzero(maybe_in(wanted.value, keys)).tolist():
                    if keys[k] not in found:
                        found[keys[k]] = np.unique(hashes[places[k, 0]:places[k, 1] - shingle_words + 1]).view(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.array([*found], dtype=np.uint64).view(np.int64)),
                                              pa.array([*found.values()], pa.list_(pa.int32()))], ["passage", "hashes"])

    return docs.select("text").mapInArrow(find, "passage long, hashes array<int>").join(needed, "passage")


def _colliding(passages: DataFrame) -> DataFrame:
    """bucket and passage of all passages that share a band key with another.

    Near copies collide in many bands; of the buckets that hold the same
    passages one is enough.
    """
    banded = passages.select("passage", F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket").agg(F.min("passage").alias("low"), F.max("passage").alias("high"))
              .filter("low != high").select("bucket").checkpoint())
    colliding = banded.join(shared, "bucket").distinct().checkpoint()
    held = F.sum(F.xxhash64("passage").cast("decimal(38,0)")).alias("held")
    chosen = (colliding.groupBy("bucket").agg(F.count("*").alias("n"), held).groupBy("n", "held")
              .agg(F.min("bucket").alias("bucket")).select("bucket").checkpoint())
    return colliding.join(chosen, "bucket").checkpoint()


def _similar(docs: DataFrame, passages: DataFrame, shingle_words: int, least_words: int, least_similarity: float,
             block_rows: int) -> DataFrame:
    """Edges that connect all colliding passages of enough similarity."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, group, ids, sets = ["bucket", "low", "high"], None, [], []

        def edges() -> pa.RecordBatch:
            names = np.array(ids, dtype=np.int64)
            root = similar_sets(sets, least_similarity) if len(sets) > 1 else np.arange(len(sets))
            apart = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(names[apart]), pa.array(names[root[apart]])], ["a", "b"])

        for batch in batches:
            hashes = batch.column("hashes")
            for k, now in enumerate(zip(*[batch.column(c).to_pylist() for c in [*keys, "passage"]])):
                if now[:3] != group:
                    if len(sets) > 1:
                        yield edges()
                    group, ids, sets = now[:3], [], []
                ids.append(now[3])
                sets.append(hashes[k].values.to_numpy())
        if len(sets) > 1:
            yield edges()

    colliding = _colliding(passages)
    needed = colliding.select("passage").distinct().checkpoint()
    sets = _shingle_sets(docs, needed, shingle_words, least_words).distinct().checkpoint()
    members = in_blocks(colliding, "passage", block_rows).select("bucket", "low", "high", "passage").checkpoint()
    keys = ["bucket", "low", "high"]
    return (members.join(sets, "passage").select(*keys, "passage", "hashes").repartition(*keys)
            .sortWithinPartitions(*keys).mapInArrow(link, "a long, b long"))


def drop_repeated_passages(docs: DataFrame, least_words: int = 45, shingle_words: int = 5,
                           least_similarity: float = 0.8, bands: int = 10, rows: int = 3,
                           block_rows: int = 4096) -> DataFrame:
    """``docs`` without passages of ``least_words`` words or more that repeat an earlier one.

    Near repeats go first.  In what is left, exact repeats go wherever they stand
    in a line or text, with the words on either side kept (see repeated_runs).  So
    a copy that went as part of a near repeat never counts as the one that stays.
    Near repeats are whole lines, or runs of shorter lines (see long_passages): two are alike if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``least_similarity``; likeness carries over from one to the next.  The one
    with the smallest doc_id and place stays, a null doc_id coming first.  With
    10 bands of 3 rows, alike passages meet with a chance of 99.9 % at a
    similarity of 0.8, and more above it.  Null, empty and short texts stay as
    they are.  Identical rows, doc_id included, count as one document.  All
    columns stay, and n_removed_lines, the number of lines that went or lost
    words, is added, or replaced.
    """
    checkpoint_root(docs.sparkSession)
    passages = _passages(docs, shingle_words, least_words, bands, rows).checkpoint()
    similar = _similar(docs, passages, shingle_words, least_words, least_similarity, block_rows)
    components = connected_components(similar).checkpoint()
    places = passages.select("passage", F.struct("doc_id", "row", "start").alias("place"), "stop")
    grouped = (places.join(components, F.col("passage") == F.col("node"), "left")
               .select("place", "stop", F.coalesce("component", "passage").alias("alike")).checkpoint())
    first = (grouped.groupBy("alike").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n").checkpoint())
    near = grouped.join(first, "alike").filter("place > first").select("place.row", "place.start", "stop")
    folder = state_folder(docs.sparkSession, "passages", uuid.uuid4().hex)
    before = "_".join(["removed", *docs.columns])  # a name that no column has
    left = remove_runs(docs, near, folder).withColumnRenamed("n_removed_lines", before)
    done = remove_runs(left, repeated_runs(left, least_words))
    return done.withColumn("n_removed_lines", F.col("n_removed_lines") + F.col(f"`{before}`")).drop(before)
