"""Removing runs of lines that repeat anywhere in a corpus.

Every three consecutive lines make a window, and windows overlap.  A window
whose lines stood in the same order earlier in the corpus marks its lines,
and the marks of overlapping windows merge into the passage that goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by doc_id and text; identical rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def remove_lines(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` without their marked lines, which n_removed_lines counts.

    ``marked`` has one row per ``row`` (see row_key) with the numbers of its
    lines, from 0, in ``lines``.  Unmarked texts stay as they are.
    """
    joined = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc")).join(marked, "row", "left")
    all_lines = F.split("doc.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), F.col("lines"))
    text = F.array_join(F.transform(kept, lambda i: F.get("split", i)), "\n")
    cut = joined.withColumn("split", F.when(F.col("lines").isNotNull(), all_lines)).select(
        "doc", F.when(F.col("lines").isNotNull(), text).otherwise(F.col("doc.text")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("removed"))
    columns = [F.col("text") if c == "text" else F.col("doc")[c].alias(c)
               for c in docs.columns if c != "n_removed_lines"]
    return cut.select(*columns, F.greatest("removed", F.lit(0)).alias("n_removed_lines"))


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` without runs of ``window`` or more lines that repeat an earlier run.

    Earlier means a smaller doc_id, or a smaller line number in the same text;
    a null doc_id comes first.  Lines count as equal if all characters are.
    Lines without a word neither fill a window nor go.  Texts with fewer lines
    than a window, null and empty ones included, stay whole.  Identical rows,
    doc_id included, count as one document.  All columns stay, and
    n_removed_lines is added, or replaced.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"),
        F.filter(F.transform(F.split(docs["text"], "\n", -1), lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                 lambda x: F.btrim(x["line"], F.lit(WHITE_SPACE)) != "").alias("lines")).filter(F.size("lines") >= window)
    part = lambda i, field: [F.get("lines", i + k)[field] for k in range(window)]
    windows = lines.select("doc_id", "row", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("lines") - window),
        lambda i: F.struct(F.xxhash64(*part(i, "line")).alias("hash"), F.array(*part(i, "i")).alias("lines")))).alias("w"))
    windows = windows.select("w.hash", "w.lines", F.struct("doc_id", "row", F.col("w.lines")[0].alias("line")).alias("place"))
    windows = windows.checkpoint()
    repeated = (windows.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n").checkpoint())
    marked = (windows.join(repeated, "hash").filter("place > first")
              .select("place.row", F.explode("lines").alias("line"))
              .groupBy("row").agg(F.collect_set("line").alias("lines")))
    return remove_lines(docs, marked)
