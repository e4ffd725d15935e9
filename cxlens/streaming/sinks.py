"""Running streams to completion and reading back their results.

Two sink shapes cover every feed:

* Append feeds (filters and de-duplicated lists) go to a Parquet file sink.
  Its commit log makes the output exactly-once: a batch that is retried
  after a failure does not leave its files twice.
* Running aggregates are written in update mode through ``foreachBatch``
  into an upsert log: each micro-batch's changed rows go into their own
  ``batch_id`` partition, replaced as a whole if the batch is retried.  The
  current result is, per key, the row of the latest batch -- a keyed
  ``max_by`` that Spark aggregates partially, so reading never gathers a
  key's history in one place.

Runs use the ``availableNow`` trigger: process whatever has arrived, then
stop.  Started again with the same checkpoint, a stream resumes after the
last committed batch and reads only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from cxlens.sources.tables import table_path

BATCH_COLUMN = "batch_id"


def stream_path(root: str, name: str) -> str:
    """Stream source path of a table: a glob naming exactly ``<name>.parquet``.

    The glob form lets the file source follow a table that is a folder of
    part files (new files are picked up as they land) as well as a table
    that is a single file.
    """
    base = table_path(root, name)
    folder, leaf = base.rsplit("/", 1)
    return f"{folder}/{{{leaf}}}"


def _no_output_yet(error: AnalysisException) -> bool:
    """The sink folder is missing or holds no data files yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_stream(spark: SparkSession, root: str, name: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))


def run_append(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Write an append-only stream to Parquet until the available input is processed."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_append(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Rows committed to an append sink (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as e:
        if not _no_output_yet(e):
            raise
        return spark.createDataFrame([], schema)


def run_upsert(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Write a running aggregate's changed rows per micro-batch into an upsert log."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.partitionBy(BATCH_COLUMN).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(sink))

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_upserts(spark: SparkSession, sink: str, schema, keys: Sequence[str]) -> DataFrame:
    """Current value per key of an upsert log: the row of the latest batch."""
    try:
        log = spark.read.parquet(sink)
    except AnalysisException as e:
        if not _no_output_yet(e):
            raise
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return (log.groupBy(*keys).agg(latest)
            .select(*[F.col(f.name).cast(f.dataType) if f.name in keys
                      else F.col(f"_v.{f.name}").cast(f.dataType).alias(f.name)
                      for f in schema.fields]))
