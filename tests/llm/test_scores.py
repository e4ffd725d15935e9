"""Host rules against a plain version, and both classifiers on held-out rows."""

import re
from collections import defaultdict

from cxlens.llm.calibration import fold
from cxlens.llm.host_rules import host_verdicts
from cxlens.llm.quality import fit_quality
from cxlens.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.conftest import prose


def plain_statistics(text):
    text = text or ""
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {j for own in places.values() if len(own) > 1 for i in own for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_statistics_equal_plain_ones(documents):
    got = sorted((tuple(r)[:7] for r in host_verdicts(documents).collect()), key=str)
    assert got == sorted(((r.doc_id, *plain_statistics(r.text)) for r in documents.collect()), key=str)
    assert host_verdicts(documents.limit(0)).count() == 0


def test_failures_count_where_they_are_typical_of_the_host(spark):
    symbols = " ".join(f"{w} ##" for w in dict.fromkeys(prose(1, 400).split())) + " " + " ".join(f"n{k}" for k in range(40))
    clean = " ".join(f"word{k}" for k in range(60))
    rows = [(k, clean if k else symbols, "clean") for k in range(400)] + [(k, symbols if k % 2 else clean, "junk") for k in range(400, 500)]
    kept = {r.doc_id for r in host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()}
    assert kept == {*range(400), *range(400, 500, 2)}


def made_up_labels(spark, other):
    """Invented labelled texts: every third one is of the other kind."""
    texts = [other(k) if k % 3 == 0 else prose(k, 60 + k % 50) for k in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(k, int(k % 3 == 0), int(k % 3 != 0)) for k in range(900)], "doc_id long, toxic int, quality int")


def held_out_accuracy(scored, labels, label, threshold):
    rows = scored.selectExpr("doc.doc_id", "score").join(labels, "doc_id").filter(fold(labels["doc_id"]) == 0).collect()
    return sum((r.score >= threshold) == (r[label] == 1) for r in rows) / len(rows)


def test_toxicity_learns_insults_from_labels(spark):
    docs, labels = made_up_labels(spark, lambda k: prose(k, 40) + f" zorgbl{'aeiou'[k % 5]}n you " + prose(k + 1, 30))
    model = fit_toxicity(docs, labels, trees=5)
    scored = model.score(docs)
    assert held_out_accuracy(scored, labels, "toxic", 0.5) > 0.97
    assert scored.filter("score between 0 and 1").count() == 902
    assert drop_toxic(docs, model).columns == docs.columns
    assert drop_toxic(docs.limit(0), fit_toxicity(docs, labels.limit(0))).count() == 0


def test_quality_learns_repetition_from_labels(spark):
    docs, labels = made_up_labels(spark, lambda k: " ".join([prose(k, 1)] * 40 + [prose(k + 1, 1)] * 30))
    scored = fit_quality(docs, labels, waves=64).score(docs)
    assert held_out_accuracy(scored, labels, "quality", 0.3) > 0.97
    assert scored.filter("score between 0 and 1").count() == 902
    assert fit_quality(docs, labels.limit(0), waves=8).score(docs).count() == 902


def _verdicts(spark, hosts):
    """Kept documents of hosts given as (name, documents, failing documents); the failing ones are full of symbols."""
    good, bad = " ".join(f"word{k}" for k in range(60)), " ".join(f"#{k}|*$" for k in range(60))
    rows = [(n * 1000 + k, bad if k < failing else good, name) for n, (name, size, failing) in enumerate(hosts) for k in range(size)]
    return {r.doc_id for r in host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()}


def test_single_failures_of_small_hosts_are_chance(spark):
    assert len(_verdicts(spark, [(f"h{n}", 4, int(n % 50 == 0)) for n in range(500)])) == 2000


def test_hosts_with_many_failures_lose_them_beside_small_hosts(spark):
    kept = _verdicts(spark, [("bad", 200, 150), *[(f"h{n}", 4, 0) for n in range(1, 100)]])
    assert kept == {*range(150, 200), *[n * 1000 + k for n in range(1, 100) for k in range(4)]}
