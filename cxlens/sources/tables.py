"""Loading warehouse tables and scoping them to a market and date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a table under a warehouse folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Named tables of one warehouse folder, read lazily with their schemas.

    ``Tables`` also accepts ready DataFrames (``Tables.of(...)``), which is how
    tests and callers with their own catalog hand in data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not provided")
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(table_path(self.root, name))
        return self._frames[name]


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def between_dates(col: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive fixed date range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(as_date(start)), F.lit(as_date(end)))
