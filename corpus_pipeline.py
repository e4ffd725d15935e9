"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then repeated runs of lines, near copies of whole
documents and repeated passages; what is left is packed.  Every stage takes
the documents that the one before it kept, and each result is written as
Parquet and read again, so a lost executor never sends work back more than a
stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.llm import lines, packing, passages, simhash, toxicity
from cxlens.session import state_folder


def _as_documents(cut: DataFrame) -> DataFrame:
    """Cut documents with their own columns; n_chars follows the new text."""
    n_chars = F.when(F.col("n_removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).drop("n_removed_lines")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the table ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of three or more lines that repeat an earlier run."""
    return _as_documents(lines.drop_repeated_lines(docs, window=3))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in four bits at most."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long passages that repeat an earlier one, or lines that nearly do."""
    return _as_documents(passages.drop_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences of 2048 tokens."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the last one's result.

    Results lie in a new folder under ``spark.checkpoint.dir``, one sub-folder
    per stage.
    """
    folder = state_folder(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
