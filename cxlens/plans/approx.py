"""Approximate reports for long date ranges.

Each report keeps a fixed-size summary per group instead of the group's
values: HyperLogLog++ registers for distinct counts and Greenwald-Khanna
summaries for percentiles.  Both are partial aggregates, so every map task
folds its rows into one small summary per group before the shuffle, and a
market or day that holds a third of all rows still costs one summary per
task, not a third of the data in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import month_start, week_start
from cxlens.operators.delivery import order_timings
from cxlens.sources import Tables
from cxlens.sources.stored import replace_dates
from cxlens.sources.tables import between_dates

# Relative standard deviation asked of the distinct-count sketches.  At
# 0.01 the estimate stays well inside a 5% relative error bound.
DISTINCT_RSD = 0.01
# Accuracy of the percentile summaries: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# 2 ** 13 registers: a relative standard deviation of 1.2%, in 4 kB at most.
SKETCH_BITS = 13


def approx_top_contact_reasons(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent contact reasons per market and ISO week.

    Reasons form a bounded taxonomy, so the counts per (market, week,
    reason) are few and are computed exactly with a map-side combined
    count; only that small grouped result is ranked.  Ties in count are
    broken by reason text so the ranking is deterministic.
    """
    counts = (t["contacts"]
              .where(F.col("contact_reason_l3").isNotNull())
              .groupBy("global_entity_id", week_start("created_date").alias("week_start"),
                       "contact_reason_l3")
              .agg(F.count("*").alias("contacts")))
    order = Window.partitionBy("global_entity_id", "week_start").orderBy(
        F.col("contacts").desc(), F.col("contact_reason_l3"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= F.lit(k))
            .select("global_entity_id", "week_start", "rank", "contact_reason_l3", "contacts"))


def approx_monthly_gross_orders(t: Tables, start: dt.date = dt.date(2023, 1, 1),
                                end: dt.date = dt.date(2024, 3, 31),
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct gross orders per calendar month (HyperLogLog++)."""
    return (t["order_facts"]
            .where(between_dates("order_date", start, end) & F.col("is_gross_order"))
            .groupBy(month_start("order_date").alias("month_start"))
            .agg(F.approx_count_distinct("order_code", rsd).alias("total_orders")))


def approx_delay_percentiles(t: Tables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order lateness per market and day.

    The percentiles are values of the group (not interpolated); the order
    count is exact.
    """
    timings = order_timings(t["logistics_orders"]).where(F.col("dt_from_pdt").isNotNull())
    q = F.percentile_approx("dt_from_pdt", [0.5, 0.9], accuracy)
    return (timings.groupBy("global_entity_id", "created_date")
            .agg(F.count("*").alias("orders"), q.alias("_q"))
            .select("global_entity_id", "created_date", "orders",
                    F.col("_q")[0].cast("double").alias("p50_delay"),
                    F.col("_q")[1].cast("double").alias("p90_delay")))


def approx_weekly_contacting_customers(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers contacting support per market and ISO week."""
    return (t["contacts"]
            .groupBy("global_entity_id", week_start("created_date").alias("week_start"))
            .agg(F.approx_count_distinct("stakeholder_id", rsd).alias("customers")))


def store_customer_sketches(t: Tables, target: str) -> DataFrame:
    """Stores one sketch of the ordering customers per market and date; a rerun replaces the stored dates."""
    daily = (t["platform_orders"].where(F.col("customer_uuid").isNotNull())
             .groupBy("global_entity_id", F.col("ordered_at_date_local").alias("order_date"))
             .agg(F.hll_sketch_agg("customer_uuid", F.lit(SKETCH_BITS)).alias("customers")))
    return replace_dates(daily, target, "order_date")


def customer_counts(sketches: DataFrame, ranges: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct customers over the days of each range that end with each stored date, from the sketches alone.

    Merged sketches count a customer of several days once.  Each task merges
    what it holds before the shuffle.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age")
    spread = sketches.select("global_entity_id", "order_date", "customers", age).withColumn("order_date", F.date_add("order_date", F.col("age")))
    return (spread.groupBy("global_entity_id", "order_date")
            .agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("customers")))).alias(f"customers_{days}d")
                   for days in ranges], F.min("age").alias("latest"))
            .where("latest = 0").drop("latest"))
