"""Byte-level BPE encoding by replaying the merges over a whole vocabulary of words.

Texts repeat their words, so each distinct word of a batch is encoded once.
All of them lie in one array of symbols.  An inverted index leads from each
mergeable pair to its positions, and the pairs are merged in rank order, all
positions of a pair at once; a merge touches only the symbols beside it and
the index entries of the pairs that it makes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cxlens.llm.encoders import SPLIT_PATTERN, ChunkCache, read_ranks

NONE = np.int64(1 << 40)  #: the rank of pairs that don't merge


class MergeTable:
    """Ranks of a vocabulary, and the token that each pair of tokens merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; negative symbols never merge."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)


def merge_word(word: bytes, table: MergeTable) -> list[int]:
    """Token ids of one word: the pair of lowest rank merges first, the leftmost of equals."""
    symbols = table.first[list(word)].tolist()
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    rank_of = lambda i: table.pairs.get(symbols[i] << 32 | symbols[after[i]]) if after[i] < len(word) else None
    queue = [(rank, i) for i in range(len(word)) if (rank := rank_of(i)) is not None]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        if symbols[i] < 0 or rank_of(i) != rank:
            continue
        j = after[i]
        symbols[i], symbols[j], after[i] = rank, -1, after[j]
        if after[i] < len(word):
            before[after[i]] = i
        for place in (before[i], i):
            if place >= 0 and (new := rank_of(place)) is not None:
                heapq.heappush(queue, (new, place))
    return [s for s in symbols if s >= 0]


def _leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Drops places whose first symbol the pair before them takes, as in "aaa"."""
    overlaps = np.flatnonzero(after[places[:-1]] == places[1:]) + 1
    if not len(overlaps):
        return places
    keep = np.ones(len(places), dtype=bool)
    for k in overlaps.tolist():
        keep[k] = not keep[k - 1]
    return places[keep]


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of every word as little-endian 32-bit numbers; an empty word has none.

    Where a merge makes a pair of lower or equal rank, the merges of that
    word no longer follow the common order, and it is merged by itself.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes + 1) - sizes  # a separator stands before each word and at the end
    symbols = np.full(int(sizes.sum()) + len(words) + 1, -1, dtype=np.int64)
    inside = np.ones(len(symbols), dtype=bool)
    inside[starts - 1] = inside[-1] = False
    symbols[inside] = table.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
    after = np.arange(1, len(symbols) + 1)
    before = np.arange(-1, len(symbols) - 1)
    rank_at = np.full(len(symbols), NONE)
    rank_at[:-1] = table.merged(symbols[:-1], symbols[1:])
    alone = np.zeros(len(symbols), dtype=bool)

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(places: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heapq.heappush(queue, rank)

    mergeable = np.flatnonzero(rank_at < NONE)
    if len(mergeable):
        add(mergeable, rank_at[mergeable])
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        places = places[rank_at[places] == rank]
        if not len(places):
            continue
        places = _leftmost(places, after)
        gone = after[places]
        then = after[gone]
        symbols[places] = rank
        symbols[gone] = -2
        rank_at[gone] = NONE
        after[places] = then
        before[then] = places
        beside = np.concatenate([before[places], places])
        ranks = table.merged(symbols[beside], symbols[after[beside]])
        rank_at[beside] = ranks
        made = ranks < NONE
        if made.any():
            beside, ranks = beside[made], ranks[made]
            early = ranks <= rank
            if early.any():
                alone[beside[early]] = True
                beside, ranks = beside[~early], ranks[~early]
            if len(beside):
                add(beside, ranks)
    held = symbols >= 0
    ids = symbols[held].astype("<u4").tobytes()
    ends = np.cumsum(held)[starts + sizes - 1] * 4 if len(words) else []
    encoded, start = [], 0
    for end in np.asarray(ends).tolist():
        encoded.append(ids[start:end])
        start = end
    for k in np.unique(np.searchsorted(starts, np.flatnonzero(alone), side="right") - 1).tolist():
        encoded[k] = np.array(merge_word(words[k], table), dtype="<u4").tobytes()
    return encoded


@lru_cache(maxsize=2)
def _encoder(ranks_file: str) -> tuple[ChunkCache, MergeTable]:
    """An encoder by merge replay and its table, once per process."""
    table, split = MergeTable(read_ranks(ranks_file)), regex.compile(SPLIT_PATTERN)

    def encode_new(texts: list[str]) -> list[bytes]:
        pieces = [split.findall(text) for text in texts]
        words = list({piece for own in pieces for piece in own})
        ids = dict(zip(words, replay_merges([w.encode() for w in words], table)))
        return [b"".join([ids[piece] for piece in own]) for own in pieces]

    return ChunkCache(encode_new), table


def _in_batches(texts: Iterator[str], chars: int) -> Iterator[list[str]]:
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= chars:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def _mapped(docs: DataFrame, ranks_file: str, batch_chars: int, schema: str, columns) -> DataFrame:
    """Runs ``columns(table, ids of a text)`` on every row; the values follow doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _encoder(ranks_file)
        for batch in batches:
            done = 0
            for texts in _in_batches((t.as_py() or "" for t in batch.column("text")), batch_chars):
                rows = [columns(table, ids) for ids in encoder.encode(texts)]
                ids = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows))],
                                                 [c.split()[0] for c in schema.split(", ")])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, schema)


def decode(ids: bytes, table: MergeTable) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(table.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, ranks_file: str, batch_chars: int = 30_000_000) -> DataFrame:
    """doc_id and token_ids (array of long) of every row of ``docs``.

    ``ranks_file`` is a ``.tiktoken`` file that every worker can read.  A null
    or empty text has no tokens; repeated rows are encoded each; other columns
    of ``docs`` are not read.
    """
    return _mapped(docs, ranks_file, batch_chars, "doc_id long, token_ids array<long>",
                   lambda table, ids: (np.frombuffer(ids, dtype="<u4").astype(np.int64),))


def encoding_digests(docs: DataFrame, ranks_file: str, batch_chars: int = 30_000_000) -> DataFrame:
    """doc_id, n_tokens, SHA-256 of the ids and of the bytes they decode to.

    Compares encodings between systems without storing them: ids count as
    little-endian unsigned 32-bit integers.  Rows are treated as in
    ``encode_texts``; the digests of a text without tokens are those of no bytes.
    """
    return _mapped(docs, ranks_file, batch_chars,
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda table, ids: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                       hashlib.sha256(decode(ids, table)).hexdigest()))
