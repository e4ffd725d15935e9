"""Labelled samples, and scores that state how often the label is 1."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """0 to 4 by doc_id; documents of fold 0 are held out from all learning."""
    return (F.crc32(doc_id.cast("string")) % 5).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """doc_id, text and label (0.0 or 1.0) of about ``most_rows`` rows outside fold 0.

    Rows are chosen by a hash of doc_id.  Their number is bounded, so they are
    broadcast to the documents.
    """
    known = labels.select(labels["doc_id"].cast("long").alias("id"), labels[label].cast("double").alias("label")).filter(
        F.col("label").isin(0.0, 1.0) & (fold(F.col("id")) != 0))
    share = min(1.0, most_rows / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["id"]).select("doc_id", "text", "label")


def isotonic(scored: DataFrame) -> IsotonicRegressionModel | None:
    """A rising step function from ``score`` to the mean of ``label``; None without rows."""
    if scored.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated").fit(scored)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Replaces ``score`` by its calibrated value between 0 and 1."""
    if model is None:
        return scored
    bounded = F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))
    return model.transform(scored).withColumn("score", bounded).drop("calibrated")
