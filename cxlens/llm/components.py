"""Groups of linked rows, without bringing the links of a group together.

``in_blocks`` deals out groups whose members must all meet, so that no task
holds a large group whole.  ``connected_components`` follows links between
rows to the smallest member of each component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, member: str, block_rows: int) -> DataFrame:
    """Adds ``low`` and ``high``: every two rows of a ``bucket`` share a pair of blocks.

    A bucket of more than ``block_rows`` rows is cut into blocks by the hash
    of ``member``, and each row goes to every pair that its ``own`` block is
    in.  So no task has to hold more than two blocks, however large a bucket
    is.  The sizes of large buckets are broadcast up to a million of them.
    """
    sizes = members.groupBy("bucket").count().filter(F.col("count") > block_rows).checkpoint()
    if sizes.count() <= 1_000_000:
        sizes = F.broadcast(sizes)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    return (members.join(sizes, "bucket", "left")
            .withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("count", "blocks", "other"))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of ``a[i]`` and ``b[i]``; ``root`` holds the smallest member of each set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Moves the edges of each node ``a`` to the smallest of its neighbours and itself.

    ``larger``: to all neighbours belong edges, and those of larger ones move.
    Otherwise ``a`` is the larger end, and its edges to smaller ones move.
    """
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger:
        around = around.filter("b > a")
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``edges`` (columns a and b, long).

    Large-star and small-star steps take turns until no edge moves: then each
    node's only edge leads to the smallest node of its component.  An edge
    with a null end or from a node to itself links nothing.
    """
    edges = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
