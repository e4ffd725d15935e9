"""Hard negatives against a plain search over all rows, in one block and in many."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cxlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, size int"


def plain(rows, anchors, k=5):
    """The same search over every pair of rows."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in kept:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in kept if j != i and len(w) == len(v))
        for score, j, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:k]
            found += [(i, j, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    found = [(i, draw.randrange(3), [float(round(c + draw.gauss(0, 0.5), 2)) for c in draw.choice(centres)], "x", 1) for i in range(300)]
    same = found[10][2]
    found += [(300 + i, i % 2, same, None, None) for i in range(40)]  # ties
    found += [(400, 1, [0.0] * 20, "", 0), (401, None, same, "", 0), (402, 1, None, "", 0), (403, 1, [], "", 0), (None, 1, same, "", 0),
              (404, 1, [None] + same[1:], "", 0), (405, 1, [math.nan] + same[1:], "", 0), (410, 1, [math.inf] + same[1:], "", 0),
              (420, 7, same, "", 0), (430, 1, [1.0, 2.0], "", 0), (431, 1, [1.0, 1.5], "", 0), (432, 2, [1.0, 1.4], "", 0)]
    return found


@pytest.mark.parametrize("block_rows, block_anchors", [(16_384, 4096), (50, 9)])
def test_matches_a_search_over_all_pairs(spark, rows, block_rows, block_anchors):
    vectors = spark.createDataFrame(rows + rows[:30], SCHEMA)
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows, block_anchors=block_anchors)
    want = plain([(i, label, v and [None if x is None else float(x) for x in v]) for i, label, v in
                  vectors.select("vec_id", "label", "embedding").distinct().collect()], 10)
    assert len(want) > 100
    assert sorted(tuple(r) for r in got.collect()) == want


def test_an_empty_table_has_none(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
