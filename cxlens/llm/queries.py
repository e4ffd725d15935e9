"""The operators applied to the tables of a folder, with production parameters.

Every function takes the session and the folder of ``<table>.parquet`` files.
Tokenizer files come from the folder ``TOKENIZER_DIR``, the same on all machines.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.llm import host_rules, lines, merge_replay, packing, passages, quality, simhash, token_counts, toxicity, vectors, warc
from cxlens.llm.calibration import fold
from cxlens.session import state_folder


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.token_counts(_read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), max_tokens=1024)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens."""
    return packing.packed_sequences(_read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=2048)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return merge_replay.encoding_digests(_read(spark, root, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    groups = simhash.simhash_groups(_read(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics of every document and whether it passes the rules of its host."""
    return host_rules.host_verdicts(_read(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without runs of three or more lines that repeat an earlier run."""
    return lines.drop_repeated_lines(_read(spark, root, "documents"), window=3)


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of every embedding among those with its label."""
    return vectors.near_vectors(_read(spark, root, "embeddings"), least_cosine=0.98)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without long passages that repeat an earlier one, or lines that nearly do."""
    return passages.drop_repeated_passages(_read(spark, root, "documents"))


def _scored(model: toxicity.ToxicityModel | quality.QualityModel, docs: DataFrame, threshold: float) -> DataFrame:
    return model.score(docs).select(
        F.col("doc.doc_id").alias("doc_id"), (fold(F.col("doc.doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labelled ones of folds 1 to 4."""
    docs = _read(spark, root, "documents")
    return _scored(toxicity.fit_toxicity(docs, _read(spark, root, "labels")), docs, 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labelled ones of folds 1 to 4."""
    docs = _read(spark, root, "documents")
    return _scored(quality.fit_quality(docs, _read(spark, root, "labels")), docs, 0.3)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages under the shared checkpoint folder, and reads every capture back through the index."""
    pages = _read(spark, root, "pages")
    folder = state_folder(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(pages, folder, dt.datetime.now(dt.timezone.utc), least_bytes=1000)
    return warc.read_captures(spark, folder, pages.select("url")).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"), "record_type", "refers_to")
