"""The fraud review sheet: cohort, fan-out and features against whole-market versions."""

from pyspark.sql import functions as F

from cxlens import jobs, params
from cxlens.functions.dates import days_back
from cxlens.operators.risk import red_flag_claims

FEATURES = [("last_6_months_orders", "orders"),
            ("last_6_months_darkstore_order_percentage", "darkstore_share"),
            ("last_6_months_avg_gmv", "avg_gmv"),
            ("associated_customer_count", "associated_customer_count"),
            ("last_6_months_refund_percentage", "refund_rate"),
            ("incident_rate", "incident_rate")]


def _sheet(spark, root):
    return jobs.flagged_customer_review(spark, root)


def _whole(spark, root):
    """Whole-market features, columns prefixed with ``w_`` (the key excepted)."""
    whole = jobs.customer_risk_features(spark, root)
    return whole.select("customer_code", *[F.col(b).alias(f"w_{b}") for _, b in FEATURES])


def _mismatch():
    return " OR ".join(f"NOT ({a} <=> w_{b})" for a, b in FEATURES)


def test_sheet_covers_exactly_the_labelled_red_flag_claims(spark, sf001):
    sheet = _sheet(spark, sf001)
    claims = (red_flag_claims(spark.read.parquet(f"{sf001}/claim_intents.parquet"), params.HOME,
                              days_back(params.AS_OF, 7))
              .select(F.col("created_date_localtime").alias("order_date"),
                      F.col("order_id").alias("order_code"),
                      F.col("customer_id").alias("customer_code")).distinct())
    profiles = spark.read.parquet(f"{sf001}/customer_profiles.parquet").where(
        (F.col("global_entity_id") == params.HOME) & F.col("is_labelled"))
    expected = claims.join(profiles.select(F.col("code").alias("customer_code")).distinct(),
                           "customer_code", "left_semi").select("order_date", "order_code", "customer_code")
    got = sheet.select("order_date", "order_code", "customer_code").distinct()
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sheet.count() > 0


def test_features_match_the_whole_market_features(spark, sf001):
    sheet = _sheet(spark, sf001)
    whole = _whole(spark, sf001)
    paired = sheet.join(whole, "customer_code")
    assert paired.count() == sheet.count()
    mismatches = paired.where(_mismatch()).count()
    assert mismatches == 0


def test_sheet_runs_on_tables_with_nulls_and_copies(spark, odd):
    sheet = _sheet(spark, odd)
    whole = _whole(spark, odd)
    paired = sheet.join(whole, "customer_code")
    assert paired.count() == sheet.where(F.col("customer_code").isNotNull()).count()
    mismatches = paired.where(_mismatch()).count()
    assert mismatches == 0
