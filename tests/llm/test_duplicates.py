"""Line, passage, document and embedding duplicates against pairwise versions."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import xxhash

from cxlens.llm.components import connected_components
from cxlens.llm.lines import drop_repeated_lines
from cxlens.llm.passages import BandedMinHash, drop_repeated_passages, long_passages, shingles
from cxlens.llm.simhash import keep_one_of_each_group, simhash_groups
from cxlens.llm.vectors import near_vectors
from cxlens.llm.word_runs import hashed_words
from tests.llm.conftest import prose


def components(linked):
    """Smallest index that each index reaches through a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.array([min(label[k], *label[row]) if row.any() else label[k] for k, row in enumerate(linked)])
        if (least == label).all():
            return label
        label = least


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(9, 8), (9, 9), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 260)]} | {8: 8, 9: 8}


def test_repeated_line_runs_go_but_for_the_first(documents):
    got = {(r.doc_id, r.n_removed_lines, r.text) for r in drop_repeated_lines(documents).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert (3, 0, texts[3]) in got and (4, 4, "own start") in got
    assert {(i, t) for i, _, t in got if i != 4} == {(i, t) for i, t in texts.items() if i != 4}
    assert drop_repeated_lines(documents).columns == [*documents.columns, "n_removed_lines"]
    assert drop_repeated_lines(documents.limit(0)).count() == 0


def test_passages_that_nearly_repeat_go_but_for_the_first(documents):
    got = {r.doc_id: (r.n_removed_lines, r.text) for r in drop_repeated_passages(documents.filter("doc_id is not null"), block_rows=2).collect()}
    assert got[0][0] == 0 and got[1] == (1, "before") and got[2] == (1, "x\ny")
    assert got[5][0] == 0 and got[6] == (1, "") and got[7] == (1, "")
    changed = {1, 2, 6, 7}
    assert all(got[r.doc_id] == (0, r.text) for r in documents.filter("doc_id is not null").collect() if r.doc_id not in changed)
    assert drop_repeated_passages(documents.limit(0)).count() == 0


def test_passages_of_short_lines_go_and_their_neighbours_stay(spark):
    passage = "\n".join(prose(seed, 18) for seed in (50, 51, 52))
    texts = ["own heading\n\n" + passage, prose(60, 80) + "\n" + passage + "\n\nown end", prose(61, 30) + "\n" + prose(62, 10)]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: prose(60, 80) + "\n\nown end", 2: texts[2]}


def test_passages_inside_different_long_lines_go(spark):
    passage = prose(50, 54)
    texts = [f"{prose(60, 90)} {passage} {prose(61, 70)}", f"own start\n{prose(62, 80)} {passage} {prose(63, 120)}\nown end",
             f"{prose(64, 100)} twice {passage} within {passage} one text"]
    got = {r.doc_id: (r.n_removed_lines, r.text) for r in drop_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got == {0: (0, texts[0]), 1: (1, f"own start\n{prose(62, 80)} {prose(63, 120)}\nown end"), 2: (1, f"{prose(64, 100)} twice within one text")}


def test_a_passage_within_a_near_copy_is_not_lost(spark):
    line, passage = prose(60, 900), prose(50, 54)
    words = line.split()
    texts = [line, " ".join([*words[:400], passage, *words[400:]]), f"{prose(61, 60)} {passage} {prose(62, 60)}"]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got == {0: line, 1: "", 2: texts[2]}


def test_passages_of_short_lines_go_whatever_stands_before_them(spark):
    passage = "\n".join(prose(seed, 20) for seed in (50, 51, 52))
    texts = [prose(60, 30) + "\n" + passage, prose(61, 10) + "\n" + passage + "\nown end"]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: prose(61, 10) + "\nown end"}


def test_passages_of_short_paragraphs_go(spark):
    passage = prose(50, 30) + "\n\n" + prose(51, 30)
    texts = ["own heading\n\n" + passage, "another\n\n" + passage + "\n\nown end"]
    got = {r.doc_id: (r.n_removed_lines, r.text) for r in drop_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got == {0: (0, texts[0]), 1: (3, "another\n\n\nown end")}


def plain_passages(text, least_words):
    """Long lines, and runs of short lines up to a long or blank one, by the numbers of their words."""
    held = end = 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        end += n
        held = held + n if 0 < n < least_words else n
        if held >= least_words:
            yield end - held, end
            held = 0


def test_words_and_passages_of_blocks_equal_those_of_single_texts():
    texts = [None, "", "one", "two\n", "\nTHREE Über\x0bfour\n\n", prose(1, 7) + "\n" + prose(2, 3), "", "a b c d e\nf g\nh i j", "x\ny\n\nz\nx\ny z", "\n"]
    for block_bytes in (1, 40, 1 << 18):
        numbers, places, n_texts = [], [], 0
        for first, words in hashed_words(pa.array(["sliced off", *texts])[1:], block_bytes):
            assert first == n_texts
            n_texts += len(words.bounds) - 1
            numbers += words.numbers.tolist()
            found = long_passages(words, 4)
            own = words.texts_of(found[:, 0])
            places += zip((first + own).tolist(), *(found - words.bounds[own][:, None]).T.tolist())
        plain = [w for t in texts for w in (t or "").encode().lower().split()]
        assert n_texts == len(texts) and len(numbers) == len(plain)
        assert len(set(zip(plain, numbers))) == len(set(plain)) == len(set(numbers))
        assert places == [(k, *place) for k, t in enumerate(texts) for place in plain_passages(t or "", 4)]


def test_words_of_a_text_larger_than_a_block_are_hashed_alike():
    text = f"{prose(1, 60_000)} {'a' * 300_000} {prose(2, 9)}"
    (_, words), = hashed_words(pa.array([text]))
    plain = text.encode().lower().split()
    assert len(words.numbers) == len(plain)
    assert len(set(zip(plain, words.numbers.tolist()))) == len(set(plain)) == len(set(words.numbers.tolist()))


def test_signatures_of_passages_take_little_more_time_than_splitting_words():
    draw = random.Random(5)
    vocabulary = [f"{draw.choice('abcdefgh')}{draw.randrange(10**6)}" for _ in range(200_000)]
    texts = ["\n".join(" ".join(draw.choices(vocabulary, k=80)) for _ in range(4)) for _ in range(2000)]

    def split():
        return sum(len(text.encode().lower().split()) for text in texts)

    def sign():
        minhash = BandedMinHash(10, 3)
        for _, words in hashed_words(pa.array(texts)):
            starts, stops = long_passages(words, 45).T
            minhash.keys(shingles(words, 5), starts, stops - 4)

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    assert min(seconds(sign) for _ in range(3)) < 15 * min(seconds(split) for _ in range(3))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_pairwise_ones(spark, documents):
    texts = [r.text for r in documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    for seed in range(40):  # near copies that drift away from the first one
        words = prose(seed // 8, 400).split()
        for k in range(seed % 8 * 3):
            words[random.Random(k).randrange(400)] = "drift"
        texts.append(" ".join(words))
    prints = np.array([plain_fingerprint(t) for t in texts], dtype=np.uint64)
    want = components(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_rows in (4096, 5):
        got = sorted(map(tuple, simhash_groups(rows, block_rows=block_rows).collect()))
        assert got == [(i, int(p), c) for i, (p, c) in enumerate(zip(prints.view(np.int64), want.tolist()))]
    assert sorted(r.doc_id for r in keep_one_of_each_group(rows).collect()) == sorted(set(want.tolist()))
    assert simhash_groups(rows.limit(0)).count() == 0
    assert [r.component_id for r in simhash_groups(documents).filter("doc_id is null").collect()] == [None]


def test_near_vectors_equal_pairwise_ones(spark):
    random_numbers = np.random.default_rng(1)
    centres = random_numbers.standard_normal((6, 16))
    vectors = [(centres[k % 6] + random_numbers.standard_normal(16) * 0.12 * (k % 4)).tolist() for k in range(120)]
    labels = [k % 2 if k % 17 else None for k in range(120)]
    vectors[3], vectors[4], vectors[5], vectors[8], vectors[9] = None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, []
    vectors[20] = vectors[32]
    usable = [bool(v) and l is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for v, l in zip(vectors, labels)]
    units = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(16) for v, ok in zip(vectors, usable)])
    linked = (units @ units.T >= 0.98) & (np.array([[a == b for b in labels] for a in labels]))
    np.fill_diagonal(linked, False)
    want = [(k, int(row.sum()), int(c), k == c) for k, (row, c) in enumerate(zip(linked, components(linked)))]
    assert sum(n for _, n, _, _ in want) > 50
    rows = spark.createDataFrame([*zip(range(120), vectors, labels)], "vec_id long, embedding array<double>, label int")
    for block_rows in (4096, 7):
        assert sorted(map(tuple, near_vectors(rows, block_rows=block_rows).collect())) == want
    assert near_vectors(rows.limit(0)).count() == 0
