"""A model that scores how likely a fraud-review customer is genuine.

The review team labels some flagged customers as genuine or not.  This
report learns those labels from each customer's history (orders, refunds,
contacts, linked accounts and fraud claims) and scores every profile of the
market, so reviewers can start with the customers most likely to be false
positives.

Features are the per-customer aggregates of ``customer_risk_features`` plus
claim counts, all computed with keyed, partially aggregated group-bys; the
model is a Spark ML pipeline, so training and scoring run on the executors.
A fifth of the labelled customers, chosen by a seeded hash of the customer
code (stable across re-runs and lost executors), is held out; the area under
the ROC curve on that fifth is reported with the scores.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions.dates import days_back
from cxlens.operators.risk import customer_risk_features, red_flag_test
from cxlens.session import checkpoint_root
from cxlens.sources import Tables

log = logging.getLogger(__name__)

HISTORY_FEATURES = ("orders", "darkstore_share", "avg_gmv", "associated_customer_count",
                    "refund_rate", "incident_rate")
CLAIM_FEATURES = ("claims", "red_flag_claims", "exploit_claims", "suspicious_claims", "legit_claims")
# Heavy-tailed counts and amounts enter the linear model on a log scale.
LOG_SCALED = ("orders", "avg_gmv", "associated_customer_count") + CLAIM_FEATURES


@dataclass
class GenuineModel:
    """A fitted model, its scores for every profile and its held-out quality.

    There is no model, and no scores, if the training labels are all alike.
    """

    model: PipelineModel | None
    scores: DataFrame | None
    holdout_auc: float | None
    train_size: int
    holdout_size: int


def customer_claim_features(claim_intents: DataFrame, entity: str) -> DataFrame:
    """Per customer: claims, red-flagged claims and claims by exploit status."""
    status = F.lower(F.trim(F.col("exploit_status")))
    claims = claim_intents.where(F.col("global_entity_id") == F.lit(entity))
    return (claims.groupBy(F.col("customer_id").alias("customer_code"))
            .agg(F.count("claim_id").alias("claims"),  # claim_id is unique
                 F.count_if(red_flag_test()).alias("red_flag_claims"),
                 F.count_if(status == "exploit").alias("exploit_claims"),
                 F.count_if(status == "suspicious").alias("suspicious_claims"),
                 F.count_if(status == "legit").alias("legit_claims")))


def genuine_features(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                     history_days: int = 180, lag_days: int = 3) -> DataFrame:
    """One row per market profile: its label columns and numeric features.

    Missing features become 0 with a matching ``*_missing`` indicator, so a
    customer without orders or claims is told apart from one with zero rates.
    Counts and amounts are ``log1p``-scaled.
    """
    profiles = t["customer_profiles"].where(F.col("global_entity_id") == F.lit(entity))
    history = customer_risk_features(profiles, t["order_facts"], t["refund_events"], t["contacts"],
                                     entity, days_back(as_of, history_days), days_back(as_of, lag_days))
    claims = customer_claim_features(t["claim_intents"], entity)
    labels = (profiles.groupBy(F.col("code").alias("customer_code"))
              .agg(F.max(F.coalesce(F.col("is_labelled"), F.lit(False))).alias("is_labelled"),
                   F.max(F.col("is_genuine").cast("int")).alias("is_genuine")))
    rows = history.join(claims, "customer_code", "left").join(labels, "customer_code")
    cols = [F.col("customer_code"), F.col("is_labelled"), F.col("is_genuine")]
    for name in HISTORY_FEATURES + CLAIM_FEATURES:
        value = F.col(name).cast("double")
        scaled = F.log1p(F.greatest(value, F.lit(0.0))) if name in LOG_SCALED else value
        cols.append(F.coalesce(scaled, F.lit(0.0)).alias(name))
        if name in HISTORY_FEATURES:
            cols.append(value.isNull().cast("double").alias(f"{name}_missing"))
    return rows.select(*cols)


def feature_columns() -> list[str]:
    return ([*HISTORY_FEATURES, *CLAIM_FEATURES]
            + [f"{n}_missing" for n in HISTORY_FEATURES])


def holdout_flag(seed: int, share: float = 0.2):
    """True for about ``share`` of the customers, by a seeded hash of the code."""
    buckets = 1000
    bucket = F.pmod(F.xxhash64(F.col("customer_code"), F.lit(seed)), F.lit(buckets))
    return bucket < F.lit(int(round(share * buckets)))


def train_genuine_model(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                        seed: int = 42, reg_param: float = 0.05) -> GenuineModel:
    """Fit on four fifths of the labelled customers, evaluate on the rest, score all."""
    # The features feed the fit (many passes), the held-out check and the
    # scoring; a checkpoint in the shared folder computes the history
    # aggregates once and keeps a lost executor from recomputing them.
    checkpoint_root(t.spark)
    features = genuine_features(t, entity, as_of).checkpoint()
    labelled = (features.where(F.col("is_labelled") & F.col("is_genuine").isNotNull())
                .withColumn("label", F.col("is_genuine").cast("double"))
                .withColumn("_holdout", holdout_flag(seed)))
    train = labelled.where(~F.col("_holdout"))
    holdout = labelled.where(F.col("_holdout"))
    holdout_size, train_size = holdout.count(), train.count()
    if train.select("label").distinct().count() < 2:
        return GenuineModel(None, None, None, train_size, holdout_size)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_columns(), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           elasticNetParam=0.0, maxIter=100),
    ])
    model = pipeline.fit(train)
    auc = None
    if holdout_size and holdout.select(F.count_distinct("label")).first()[0] == 2:
        scored = model.transform(holdout)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
    log.info("genuine model: %d train, %d held out, held-out AUC %s", train_size, holdout_size, auc)
    scores = (model.transform(features)
              .select("customer_code",
                      vector_to_array(F.col("probability"))[1].alias("genuine_score")))
    return GenuineModel(model, scores, auc, train_size, holdout_size)


def genuine_customer_model(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Scores (customer_code, genuine_score) of every profile of the market."""
    scores = train_genuine_model(t, entity, as_of).scores
    if scores is None:
        raise ValueError(f"the labelled customers of {entity} don't include both genuine and other ones")
    return scores


def genuine_model_quality(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF) -> DataFrame:
    """One row: labelled, trained and held-out customers, and the area under the held-out ROC curve.

    The area is NULL if no model can be trained or the held-out labels are all alike.
    """
    result = train_genuine_model(t, entity, as_of)
    row = (result.train_size + result.holdout_size, result.train_size, result.holdout_size, result.holdout_auc)
    return t.spark.createDataFrame([row], "labelled_customers long, trained_customers long, "
                                          "held_out_customers long, held_out_auc double")
