"""Quality scores from statistics of a text, by kernel ridge regression.

Random Fourier features turn a Gaussian kernel over the statistics into plain
products, so the fit needs only sums over the labelled rows: every partition
adds up its part of the normal equations.  Isotonic regression turns the fitted
values into chances.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.calibration import calibrated, isotonic, labelled_sample
from cxlens.session import checkpoint_root

SYMBOLS = re.compile(r"[#*$%&|<>{}=_~^\\]")
SENTENCE_END = re.compile(r"[.?](?:\s|$)")


def statistics(text: str) -> list[float]:
    """Length, repetition, typing and layout of a text, each on a scale of about one."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, chars, n_lines = max(len(words), 1), max(len(text), 1), max(len(lines), 1)
    counts = Counter(words)
    pairs = Counter(zip(words, words[1:]))
    letters = sum(map(str.isalpha, text)) or 1
    return [math.log1p(len(words)) / 5, math.log1p(len(lines)) / 3, math.log1p(n / n_lines) / 4,
            len(counts) / math.sqrt(n) / 10, max(counts.values(), default=0) / n,
            sum(c for c in pairs.values() if c > 1) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len({*lines}) / n_lines, chars / n / 10, sum(map(str.isupper, text)) / letters,
            math.sqrt(text.count("!") / n), math.sqrt(len(SYMBOLS.findall(text)) / n), math.sqrt(text.count("|") / n),
            math.sqrt(sum(map(str.isdigit, text)) / chars), 5 * len(SENTENCE_END.findall(text)) / n, letters / chars]


class FourierFeatures:
    """Cosines whose products approximate a Gaussian kernel of the given width."""

    def __init__(self, inputs: int, count: int, width: float):
        random = np.random.default_rng(3)
        self.directions = random.standard_normal((inputs, count)) / width
        self.shifts = random.uniform(0, 2 * np.pi, count)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(rows @ self.directions + self.shifts)
        return np.hstack([waves, np.ones((len(rows), 1))])


def _statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: statistics(t or ""))

    return column(text)


def _score_column(stats: Column, fourier: FourierFeatures, weights: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def column(rows: pd.Series) -> pd.Series:
        return pd.Series(fourier(np.stack(rows.to_numpy())) @ weights if len(rows) else np.zeros(0))

    return column(stats)


def _ridge(rows: DataFrame, fourier: FourierFeatures, penalty: float) -> np.ndarray:
    """Weights that minimise the squared error on ``label`` plus the penalty."""
    size = len(fourier.shifts) + 1

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                inputs = fourier(np.stack(batch.column("stats").to_numpy(zero_copy_only=False)))
                sums += inputs.T @ np.column_stack([inputs, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "part"])

    sums = np.zeros(size * (size + 1))
    for cell, total in (rows.select("stats", "label").mapInArrow(partial_sums, "cell long, part double")
                        .groupBy("cell").agg(F.sum("part")).toPandas().itertuples(index=False)):
        sums[int(cell)] = total
    sums = sums.reshape(size, size + 1)
    return np.linalg.solve(sums[:, :-1] + penalty * np.eye(size), sums[:, -1])


class QualityModel:
    """Scores texts by their statistics."""

    def __init__(self, fourier: FourierFeatures, weights: np.ndarray, calibration: IsotonicRegressionModel | None):
        self.fourier, self.weights, self.calibration = fourier, weights, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` in a struct ``doc`` and their ``score``, the chance of good quality."""
        rows = docs.select(F.struct("*").alias("doc"), _statistics_column(docs["text"]).alias("stats"))
        scored = rows.select("doc", _score_column(F.col("stats"), self.fourier, self.weights).alias("score"))
        return calibrated(scored, self.calibration).select("doc", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 40_000, waves: int = 256, width: float = 1.0,
                penalty: float = 0.01) -> QualityModel:
    """Learns from ``labels`` (doc_id, quality) on a sample of about ``most_rows`` documents.

    Three quarters of the sample fit the weights, the rest the calibration;
    equal texts go to the same part.  Documents of fold 0 are never used.
    Without labels every score is 0; null and empty texts are scored as others.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", most_rows).select(
        F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), _statistics_column(F.col("text")).alias("stats"), "label").checkpoint()
    fourier = FourierFeatures(len(statistics("")), waves, width)
    weights = _ridge(sample.filter("part < 3"), fourier, penalty)
    scored = sample.filter("part = 3").select(_score_column(F.col("stats"), fourier, weights).alias("score"), "label")
    return QualityModel(fourier, weights, isotonic(scored))
