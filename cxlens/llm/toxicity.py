"""Toxicity scores from gradient-boosted trees over a few dense features.

Insults are known from a short list and learned from labelled documents, as
words and as word beginnings, which also finds them in inflected languages.
The features measure how densely a text uses them, how close they stand to
words that address the reader, and how it is typed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.llm.calibration import calibrated, isotonic, labelled_sample
from cxlens.session import checkpoint_root

#: English insults that need no labels.
INSULTS = frozenset("""asshole bastard bitch clown coward crap cretin dirtbag disgusting dumb dumbass fool freak garbage
    idiot idiots imbecile jerk liar loser losers lunatic moron morons pathetic pig psycho retard scum scumbag shit
    stupid subhuman trash ugly vermin worthless""".split())
#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself youre ur u tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch
    euer usted ustedes tus ti vosotros""".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W_]+(?:[@$!*'_-]+[^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_][\d@$!*_]+[^\W\d_]")
NEAR = 5  #: words between an insult and an address that count as close


def units(word: str) -> list[str]:
    """A lower-case word and its beginnings, marked by a hyphen, under which insults are learned."""
    return [word, *[word[:k] + "-" for k in (4, 5, 6) if len(word) > k]]


def plain_words(text: str) -> list[str]:
    """Lower-case words, with disguised letters put right."""
    return [w if w.isalpha() else re.sub(r"[*'_-]", "", w.translate(DISGUISES)) for w in WORD.findall(text.lower())]


def features(text: str, learned: dict[str, float]) -> list[float]:
    """Insult densities, closeness to the second person, capitals, punctuation and disguise."""
    words = plain_words(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    weight = {w: max([learned.get(u, 0.0) for u in units(w)]) for w in set(words)}
    weights = [weight[w] for w in words]
    listed = [k for k, w in enumerate(words) if w in INSULTS]
    insults = sorted({*listed, *[k for k, x in enumerate(weights) if x > 0]})
    you = [k for k, w in enumerate(words) if w in SECOND_PERSON]
    near = np.searchsorted(you, [k + NEAR for k in insults], "right") - np.searchsorted(you, [k - NEAR for k in insults])
    letters = sum(map(str.isalpha, text)) or 1
    return [math.log1p(len(listed)), len(listed) / n, math.log1p(sum(x > 0 for x in weights)), sum(weights) / n,
            max(weights, default=0.0), len({words[k] for k in insults}) / n, float(len({words[k] for k in insults})),
            float(np.count_nonzero(near)) / n, len(you) / n, sum(map(str.isupper, text)) / letters,
            text.count("!") / chars, text.count("?") / chars, len(DISGUISED.findall(text)) / n, math.log1p(n)]


def learned_insults(sample: DataFrame, least_texts: int = 3, least_weight: float = 2.5) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with the log of how much likelier they are there.

    Counts distinct texts; copies count once.  All such words come to the driver:
    ``sample`` must be bounded, as it is in ``fit_toxicity``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                counts[int(label)].update({"", *[u for w in set(plain_words(text.as_py() or "")) for u in units(w)]})
        found = [*(counts[0].keys() | counts[1].keys())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), *[pa.array([counts[k][u] for u in found], pa.int64()) for k in (0, 1)]],
            ["unit", "clean", "toxic"])

    texts = sample.select("text", "label").distinct()
    counted = (texts.mapInArrow(count, "unit string, clean long, toxic long").groupBy("unit")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(F.col("toxic") >= least_texts).checkpoint())
    total = counted.filter("unit = ''").first()
    if total is None:
        return {}
    weight = F.log((F.col("toxic") + 0.1) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.1) / (total["clean"] + 1))
    marks = counted.withColumn("weight", weight).filter((F.col("weight") >= least_weight) & (F.col("unit") != ""))
    return {r["unit"]: r["weight"] for r in marks.orderBy("unit").collect()}


def _feature_column(text: Column, learned: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t or "", learned))

    return array_to_vector(column(text))


class ToxicityModel:
    """Scores texts with learned insults, trees and a calibration."""

    def __init__(self, learned: dict[str, float], trees: GBTClassificationModel | None,
                 calibration: IsotonicRegressionModel | None):
        self.learned, self.trees, self.calibration = learned, trees, calibration

    def _raw(self, docs: DataFrame) -> DataFrame:
        found = docs.withColumn("features", _feature_column(F.col("text"), self.learned))
        if self.trees is None:
            return found.withColumn("score", F.lit(0.0)).drop("features")
        return self.trees.transform(found).withColumn("score", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` in a struct ``doc`` and their ``score``, the chance of being toxic."""
        rows = docs.select(F.struct("*").alias("doc"), docs["text"].alias("text"))
        return calibrated(self._raw(rows), self.calibration).select("doc", "score")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 20) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic) on a sample of about ``most_rows`` documents.

    A half of the sample teaches the insults, three tenths the trees and the
    rest the calibration, so that none judges texts that it has learned from;
    equal texts go to the same part.  Documents of fold 0 are never used.
    Without labels of both kinds every score is 0.
    """
    checkpoint_root(docs.sparkSession)
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    sample = labelled_sample(docs, labels, "toxic", most_rows).withColumn("part", part).checkpoint()
    learned = learned_insults(sample.filter("part < 5"))
    rest = sample.filter("part >= 5").withColumn("features", _feature_column(F.col("text"), learned)).drop("text").checkpoint()
    grown = rest.filter("part < 8").cache()
    if grown.select("label").distinct().count() < 2:
        return ToxicityModel(learned, None, None)
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=5).fit(grown)
    grown.unpersist()
    scored = model.transform(rest.filter("part >= 8")).select(vector_to_array("probability")[1].alias("score"), "label")
    return ToxicityModel(learned, model, isotonic(scored))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``; null and empty texts are scored too."""
    return model.score(docs).filter(F.col("score") < threshold).select("doc.*")
