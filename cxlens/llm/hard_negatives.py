"""Hard negatives for training embedding models: rows of another label that score just below a positive.

Rows and anchors meet in blocks.  In each, an inverted index lists a row under
its leading dimensions only, as long as the norm of those left could still lift a
score to the threshold.  Partial scores and the remaining norms rule out most
pairs, and the others are scored exactly.  Each anchor's threshold falls until
its windows are full, so a block returns its best rows and no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.session import checkpoint_root

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: Scores of vectors up to this length fit in 64 bits, times 100 for the comparison of shares too.
LONGEST = 2.0**28


class SuffixNormIndex:
    """Integer vectors listed by groups of dimensions, those with the largest values first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, group: int = 8):
        self.by_energy = np.argsort(-np.square(vectors.astype(float)).sum(axis=0), kind="stable")
        self.exact, self.ids = vectors[:, self.by_energy], ids
        self.values = self.exact.astype(float)
        self.groups = [slice(k, k + group) for k in range(0, vectors.shape[1], group)]
        self.rest = self._rests(self.values)

    def _rests(self, values: np.ndarray) -> np.ndarray:
        """Norms of what is left from each group of dimensions on; the last row is zero."""
        squares = np.stack([np.square(values[:, g]).sum(axis=1) for g in self.groups] + [np.zeros(len(values))])
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    def _scores(self, queries: np.ndarray, q: np.ndarray, x: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
        parts = [np.einsum("ij,ij->i", queries[q[k:k + chunk]], self.exact[x[k:k + chunk]]) for k in range(0, len(q), chunk)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def fill(self, queries: np.ndarray, admitted: np.ndarray, low: list[np.ndarray], high: list[np.ndarray],
             k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """query, window, and the places and scores of its ``k`` best admitted rows from ``low`` to ``high``."""
        queries = queries[:, self.by_energy]
        norms = np.sqrt(np.square(queries.astype(float)).sum(axis=1))
        units = queries / np.maximum(norms, 1)[:, None]
        left = self._rests(units)
        partial, listed = np.zeros(admitted.shape), np.zeros(len(self.ids), dtype=int)
        waiting = np.arange(len(queries))
        level = longest = self.rest[0].max()
        while len(waiting):
            level = level * 0.8 if level > longest / 50 else -np.inf
            for depth, dims in enumerate(self.groups):
                more = np.flatnonzero((listed == depth) & (self.rest[depth] >= level))
                partial[np.ix_(waiting, more)] += units[waiting, dims] @ self.values[more, dims].T
                listed[more] += 1
            most = partial[waiting] + left[listed][:, waiting].T * self.rest[listed, np.arange(len(listed))]
            q, x = np.nonzero(admitted[waiting] & (most + 1e-9 * self.rest[0] >= level))
            scores = self._scores(queries, waiting[q], x)
            ends = np.searchsorted(q, np.arange(len(waiting) + 1))
            unfilled = []
            for at, query in enumerate(waiting):
                place, score = x[ends[at]:ends[at + 1]], scores[ends[at]:ends[at + 1]]
                least = level * max(norms[query], 1)
                place, score = place[score >= least], score[score >= least]
                best = np.lexsort((self.ids[place], -score))
                place, score = place[best], score[best]
                found = [np.flatnonzero((score >= a) & (score <= b))[:k] for a, b in zip(low[query], high[query])]
                if all(len(f) == k or a >= least for f, a in zip(found, low[query])):
                    yield from ((query, w, place[f], score[f]) for w, f in enumerate(found))
                else:
                    unfilled.append(query)
            waiting = np.array(unfilled, dtype=int)


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, block_rows: int, block_anchors: int) -> DataFrame:
    """anchor_id, window, vec_id, score and rank of the ``k`` best rows in each of the anchors' windows."""

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            index = SuffixNormIndex(np.stack(block["v"].to_numpy()), ids)
            for start in range(0, len(asking), 128):
                part = asking.iloc[start:start + 128]
                names = part["vec_id"].to_numpy()
                admitted = (part["label"].to_numpy()[:, None] == labels) == same_label
                admitted &= names[:, None] != ids
                for query, window, place, score in index.fill(
                        np.stack(part["v"].to_numpy()), admitted, part["low"].to_list(), part["high"].to_list(), k):
                    found.append(pd.DataFrame({"anchor_id": names[query], "window": window, "vec_id": ids[place], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "window", "vec_id", "score")}, dtype="int64")

    blocks, parts = rows.count() // block_rows + 1, anchors.count() // block_anchors + 1
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["size", "block", "part"]
    asking = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # new columns, as both sides stem from one table
    met = (rows.withColumn("size", F.size("v")).withColumn("block", share(blocks)).withColumn("part", every(parts)).groupBy(*key)
           .cogroup(asking.withColumn("size", F.size("v")).withColumn("part", share(parts)).withColumn("block", every(blocks)).groupBy(*key))
           .applyInPandas(search, "anchor_id long, window int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, block_rows: int = 16_384, block_anchors: int = 4096) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has the columns vec_id, label and embedding; ``is_anchor`` is a
    condition on vec_id.  Components are multiplied by ``scale`` and rounded down,
    and a score is the inner product of such vectors.  An anchor's positives are
    the ``positives`` best other rows of its label.  For each, the ``negatives``
    best rows of other labels are returned whose score is at most the positive's
    and at least ``least_percent`` of it.  Ties go to the smaller vec_id.

    Rows without a vec_id or label take no part, nor do embeddings that are null,
    empty, over a million long, or hold null or non-finite numbers.  Vectors of
    different size are not compared.  Of rows that share a vec_id, the smallest
    by label and embedding counts.  Other columns are not read, and an empty
    table has no negatives.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.transform(vectors["embedding"], lambda x: x.cast("double") * scale)
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].alias("label"), values.alias("v"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & (squares < LONGEST**2))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
            .select("vec_id", "row.label", F.transform("row.v", lambda x: F.floor(x)).alias("v")).checkpoint())
    anchors = rows.filter(is_anchor)
    whole = lambda value: F.array(F.lit(value).cast("long"))
    near = _best(rows, anchors.withColumns({"low": whole(LOWEST), "high": whole(HIGHEST)}), True, positives, block_rows, block_anchors)
    near = near.filter("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                            (F.col("rank") - 1).alias("window")).checkpoint()
    least = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = (near.groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.sort_array(F.collect_list(F.struct("window", least.alias("low"), F.col("positive_score").alias("high")))).alias("w"))
               .select("vec_id", "w.low", "w.high"))
    found = _best(rows, anchors.join(windows, "vec_id"), False, negatives, block_rows, block_anchors)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
