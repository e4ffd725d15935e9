"""Quality rules for documents, judged by how their host fares.

A rule that fails once may be an accident; one that fails on many pages of a
host shows how the host is made.  So each host's failure rate is estimated
for every rule, drawn towards the rate of all hosts where it has few
documents, and a document goes only for failures that are typical of its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.lines import WHITE_SPACE
from cxlens.session import checkpoint_root

#: Rules that count by host: conditions on the columns of text_statistics.
HOST_RULES = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines",
    "repeated_words": "n_repeat_words > 0.3 * n_words",
}


def _repeat_words(docs: DataFrame) -> DataFrame:
    """Adds the number of words in three-word windows that the text holds twice or more."""
    last = F.size("words") - 3
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    docs = docs.withColumn("hashes", hashes)
    ordered = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("ordered", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), ordered))
    same = lambda x, k: F.get("ordered", k)["h"].eqNullSafe(x["h"])
    found = F.filter("ordered", lambda x, k: ((k > 0) & same(x, k - 1)) | same(x, k + 1))
    covered = F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return docs.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, host, and what the rules count in every text; null counts as empty.

    Words are runs of anything but ASCII white space.  A repeated line has a
    word and equals an earlier line of its text.
    """
    text, blanks = F.coalesce(docs["text"], F.lit("")), F.lit(WHITE_SPACE)
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, blanks) != "")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("host"), text.alias("text"))
    split = (texts.withColumn("bare", F.btrim("text", blanks))
             .withColumn("words", F.when(F.col("bare") == "", F.array().cast("array<string>"))
                         .otherwise(F.split("bare", r"[\x20\x09-\x0D]+")))
             .withColumn("lines", lines))
    return _repeat_words(split).select(
        "doc_id", F.coalesce("host", F.lit("")).alias("host"), F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").alias("n_lines"))


def _shrunken_rates(checked: DataFrame) -> DataFrame:
    """host, rule and the mean of the host's failure rate under a beta prior.

    The prior has the mean of all hosts' rates, and their variance beyond what
    chance alone gives hosts of their sizes.  Where nothing is left of it, the
    prior weighs as much as a thousand documents.
    """
    counts = (checked.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(r).alias(r) for r in HOST_RULES])
              .unpivot(["host", "n"], [*HOST_RULES], "rule", "failed").withColumn("rate", F.col("failed") / F.col("n")))
    mean, chance = F.avg("rate"), F.avg(1 / F.col("n"))
    spread = F.try_divide(F.var_pop("rate") - mean * (1 - mean) * chance, 1 - chance)
    weight = F.when(spread > 0, F.least(F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(1000.0)
    prior = counts.groupBy("rule").agg(mean.alias("mean"), weight.alias("weight"))
    return counts.join(F.broadcast(prior), "rule").select(  # as many rows as there are rules
        "host", "rule", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate"))


def host_verdicts(docs: DataFrame, typical_rate: float = 0.01, min_words: int = 50) -> DataFrame:
    """The statistics of every row of ``docs``, base_failed and kept.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in
    repeated three-word windows.  Other rules reject a document if it fails
    one that more than ``typical_rate`` of its host's documents fail.  The host
    is the column ``source``; null is a host of its own, the one named "".
    Repeated rows are judged each, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    failed: list[Column] = [F.coalesce(F.expr(condition), F.lit(False)).alias(rule) for rule, condition in HOST_RULES.items()]
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    checked = text_statistics(docs).select("*", base.alias("base_failed"), *failed).checkpoint()
    typical = [F.max(F.when(F.col("rule") == rule, F.col("rate") > typical_rate)).alias(f"typical_{rule}") for rule in HOST_RULES]
    hosts = _shrunken_rates(checked).groupBy("host").agg(*typical).checkpoint()
    rejected = F.lit(False)
    for rule in HOST_RULES:
        rejected |= F.col(rule) & F.col(f"typical_{rule}")
    return checked.join(hosts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"))
