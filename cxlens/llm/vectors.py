"""Near-duplicate embeddings by counting collisions on random projections.

Vectors at a small angle lie close together on every line through space.
Each vector is projected onto many random lines.  A window around the query
holds its neighbours on a line, and pairs that meet in the windows of enough
lines are verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.components import connected_components, in_blocks, unite
from cxlens.session import checkpoint_root


def calibrated_count(lines: int, window: float, distance: float, missed: float) -> int:
    """Fewest windows in which a pair at ``distance`` meets, but for a share of ``missed``.

    On a random line the distance of such a pair is normal with standard
    deviation ``distance``, so its collisions are binomial.
    """
    meets = math.erf(window / distance / math.sqrt(2))
    chance, count = 0.0, 0
    while (chance := chance + math.comb(lines, count) * meets**count * (1 - meets)**(lines - count)) <= missed:
        count += 1
    return count


class CollisionIndex:
    """Unit vectors sorted along the first of many random lines."""

    def __init__(self, units: np.ndarray, least_cosine: float, lines: int, missed: float):
        distance = math.sqrt(max(2 - 2 * least_cosine, 1e-12)) + 1e-6
        self.window, self.least = 4 * distance, least_cosine
        self.needed = calibrated_count(lines, self.window, distance, missed)
        directions = np.random.default_rng(7).standard_normal((units.shape[1], lines))
        places = (units @ directions).astype(np.float32)
        self.order = np.argsort(places[:, 0], kind="stable")
        self.units, self.places = units[self.order], np.ascontiguousarray(places[self.order].T)

    def pairs(self, queries: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of input rows, each once, whose cosine is at least the wanted one."""
        sorted_places = self.places[0]
        for start in range(0, len(self.units), queries):
            end = min(start + queries, len(self.units))
            last = int(np.searchsorted(sorted_places, sorted_places[end - 1] + self.window, side="right"))
            met = np.zeros((end - start, last - start), dtype=np.uint8)
            for place in self.places:
                met += np.abs(place[start:end, None] - place[None, start:last]) <= self.window
            a, b = np.nonzero(met >= self.needed)
            a, b = a[a < b] + start, b[a < b] + start
            for k in range(0, len(a), 1 << 16):
                x, y = a[k:k + (1 << 16)], b[k:k + (1 << 16)]
                near = np.einsum("ij,ij->i", self.units[x], self.units[y]) >= self.least
                yield self.order[x[near]], self.order[y[near]]


def _compared(classes: DataFrame, least_cosine: float, lines: int, missed: float, block_rows: int) -> DataFrame:
    """For the classes met in each task: links to others (n) and an edge towards their component."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        units = np.stack(group["unit"].to_numpy())
        ids, own, copies = (group[c].to_numpy() for c in ("first", "own", "copies"))
        crossing = group["low"].iat[0] != group["high"].iat[0]
        n, root = np.zeros(len(group), dtype=np.int64), np.arange(len(group))
        for a, b in CollisionIndex(units, least_cosine, lines, missed).pairs():
            if crossing:
                a, b = a[own[a] != own[b]], b[own[a] != own[b]]
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
            root = unite(root, a, b)
        return pd.DataFrame({"first": ids, "n": n, "to": ids[root]})[(n > 0)]

    members = in_blocks(classes, "first", block_rows)
    return members.groupBy("bucket", "low", "high").applyInPandas(compare, "first long, n long, to long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, lines: int = 24, missed: float = 1e-4,
                 block_rows: int = 4096) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    Rows link if their labels are equal and the cosine of their embeddings, in
    double precision, is at least ``least_cosine``.  n_links counts the other
    rows linked directly, component_id is the smallest vec_id that links lead
    to, and kept marks the row that bears it.  Null labels, and embeddings
    that are null, empty, zero or hold null or non-finite numbers, link with
    nothing; nor do those of different length.  Equal embeddings are compared
    once, as a class.  ``missed`` bounds the share of links lost at the
    threshold itself.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.transform(vectors["embedding"], lambda x: x.cast("double"))
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].alias("label"), values.alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (length > 0) & (length < float("inf")))
    rows = rows.withColumn("length", F.when(usable, length))
    unit = F.transform("v", lambda x: x / F.col("length"))
    rows = rows.select("vec_id", F.when(F.col("length").isNotNull(), F.xxhash64("label", F.size("v"))).alias("bucket"),
                       F.when(F.col("length").isNotNull(), unit).alias("unit")).checkpoint()
    classes = (rows.filter("unit is not null").groupBy("bucket", "unit")
               .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint())
    met = _compared(classes, least_cosine, lines, missed, block_rows).checkpoint()
    components = connected_components(met.select(F.col("first").alias("a"), F.col("to").alias("b")))
    named = (classes.select("bucket", "unit", "first", "copies")
             .join(met.groupBy("first").agg(F.sum("n").alias("n")), "first", "left")
             .join(components, F.col("first") == F.col("node"), "left")
             .select("bucket", "unit", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")).checkpoint())
    joined = rows.join(named, ["bucket", "unit"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
