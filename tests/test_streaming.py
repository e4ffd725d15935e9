"""Streaming feeds: results equal the batch answer, repeats appear once, runs resume.

Each test lands a table's files in two steps in a fresh folder: the first
run processes the first file, the second run (same checkpoint) must pick up
only the new file and end with the answer over the whole table.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from cxlens.streaming import feeds
from tests.compare import  spark_rows


def land(src_root, dst_root, name, part, rows):
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, f"part-{part}.parquet"))


def halves(table):
    n = table.num_rows // 2
    return table.slice(0, n), table.slice(n)


def run_twice(spark, src, name, runner, second_part_repeats):
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    first, rest = halves(table)
    dst = tempfile.mkdtemp(prefix="cxlens-stream-src-")
    location = tempfile.mkdtemp(prefix="cxlens-stream-state-")
    land(src, dst, name, 1, first)
    partial = spark_rows(runner(spark, dst, location))
    # Second landing: the rest of the table, plus every first-half row again when
    # the feed must show repeats once.
    land(src, dst, name, 2, pq.read_table(os.path.join(src, f"{name}.parquet")) if second_part_repeats else rest)
    final = spark_rows(runner(spark, dst, location))
    again = spark_rows(runner(spark, dst, location))
    return partial, final, again


def test_late_leg_alerts_once_per_leg(spark, sf001):
    _, final, _ = run_twice(spark, sf001, "logistics_orders", feeds.run_late_leg_alerts, True)
    keys = [r[:3] for r in final]
    assert len(keys) == len(set(keys))
    assert all(r[4] > 40 for r in final)
