"""Refreshing the stored seamless-delivery table replaces the window and keeps older rows."""

import tempfile

from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions.dates import month_start_months_back
from cxlens.plans.delivery import refresh_seamless_delivery
from cxlens.sources import Tables
from tests.compare import spark_rows


def test_refresh_keeps_history_and_rewrites_window(spark, sf001):
    target = tempfile.mkdtemp(prefix="cxlens-refresh-") + "/seamless_delivery"
    full = spark_rows(refresh_seamless_delivery(Tables(spark, sf001), target))
    cutoff = month_start_months_back(params.AS_OF, 6)
    assert any(r[-1] < cutoff for r in full) and any(r[-1] >= cutoff for r in full)

    # The source no longer holds the old orders (as after a retention purge);
    # the stored rows before the window must survive the refresh.
    recent = Tables(spark, sf001)["logistics_orders"].where(F.col("created_date") >= F.lit(cutoff))
    again = spark_rows(refresh_seamless_delivery(
        Tables(spark, sf001, frames={"logistics_orders": recent}), target))
    assert again == full


def test_refresh_clears_dates_without_rows(spark, sf001):
    target = tempfile.mkdtemp(prefix="cxlens-refresh-") + "/seamless_delivery"
    before = spark_rows(refresh_seamless_delivery(Tables(spark, sf001), target))
    emptied = max(r[-1] for r in before)
    left = Tables(spark, sf001)["logistics_orders"].where(F.col("created_date") != F.lit(emptied))
    after = spark_rows(refresh_seamless_delivery(Tables(spark, sf001, frames={"logistics_orders": left}), target))
    assert after == [r for r in before if r[-1] != emptied]
    assert spark.read.parquet(target).count() == len(after)
