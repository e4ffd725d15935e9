"""Counts, encodings and packing against the tokenizer libraries."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cxlens.llm.encoders import SPLIT_PATTERN, read_ranks
from cxlens.llm.merge_replay import encode_texts, encoding_digests
from cxlens.llm.packing import packed_sequences, packing_plan
from cxlens.llm.token_counts import token_counts


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(text):
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(documents):
    got = sorted(map(tuple, token_counts(documents, tokenizer_file("byte_bpe_50k.json"), 100, batch_chars=1000).collect()), key=str)
    want = []
    for r in documents.collect():
        n = len(library_ids(r.text))
        want.append((r.doc_id, len((r.text or "").encode()), n, n > 100))
    assert got == sorted(want, key=str)


def test_replayed_merges_equal_the_library_and_decode_to_the_text(documents):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want, ids = [], []
    for r in documents.collect():
        own = library.encode_ordinary(r.text or "")
        ids.append((r.doc_id, own))
        want.append((r.doc_id, len(own), sha(np.array(own, "<u4").tobytes()), sha((r.text or "").encode())))
    assert sorted(map(tuple, encoding_digests(documents, ranks, batch_chars=500).collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, encode_texts(documents, ranks).collect()), key=str) == sorted(ids, key=str)


def test_packing_holds_every_token_once_without_gaps(documents):
    rows = packed_sequences(documents, tokenizer_file("byte_bpe_50k.json"), capacity=64, shares=3).collect()
    want = defaultdict(int)
    for r in documents.collect():
        ids = np.array([*library_ids(r.text), 0], "<u4")
        first = len(ids) % 64 or 64
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            end = first if not piece else start + 64
            want[r.doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    got, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_packing_plan_fills_exact_complements():
    plan = packing_plan({7: 2, 5: 1, 3: 3, 2: 1}, 10)
    assert sum(times for _, times in plan) == 3
    assert sorted(x for lengths, times in plan for x in lengths * times) == [2, 3, 3, 3, 5, 7, 7]


def test_empty_tables(documents):
    none = documents.limit(0)
    assert token_counts(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encoding_digests(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packed_sequences(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
