"""Stored tables whose date partitions a later run replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def replace_dates(rows: DataFrame, target: str, date: str, start: dt.date | None = None) -> DataFrame:
    """Writes ``rows`` over the stored dates from ``start`` on (all without one) and returns the stored table.

    The table at ``target`` is partitioned by the column ``date``, and only
    partitions are overwritten.  A stored date that has no rows any more is
    overwritten with an empty file, so every reader of the folder sees exactly
    the rows.  Which dates those are follows from the names of the files: a
    date that the write replaced has new ones.

    Rows are rebalanced on the date before the write: adaptive execution
    splits a date that holds a large share of the rows and merges small ones,
    so each date gets a handful of evenly sized files.
    """
    spark = rows.sparkSession
    old = set(spark.read.parquet(target).inputFiles()) if table_exists(spark, target) else set()
    (rows.hint("rebalance", date).write.partitionBy(date).option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(target))
    stored = spark.read.parquet(target)
    left = {file.rsplit("/", 2)[1] for file in old.intersection(stored.inputFiles())} if old else set()
    emptied = [folder for folder in left if start is None or f"{date}={start}" <= folder < f"{date}=_"]
    if not emptied:
        return stored
    nothing = spark.createDataFrame([], rows.drop(date).schema)
    for folder in emptied:
        nothing.write.mode("overwrite").parquet(f"{target}/{folder}")
    return spark.read.parquet(target)
