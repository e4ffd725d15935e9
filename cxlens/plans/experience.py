"""What customers went through with each order, and whether they ordered again.

Every side table is first reduced to one row per market and order code, so
orders are never multiplied and all joins share one hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import exact_mean, flag, money_sum, month_start, safe_ratio
from cxlens.functions.dates import days_back
from cxlens.operators.delivery import order_timings
from cxlens.operators.support import customer_contacts
from cxlens.sources import Tables
from cxlens.sources.stored import replace_dates

ORDER = ["global_entity_id", "order_code"]


def minutes_late(logistics_orders: DataFrame) -> DataFrame:
    """Per order, actual minus promised delivery time; the largest of several."""
    return (order_timings(logistics_orders)
            .groupBy("global_entity_id", F.col("platform_order_code").alias("order_code"))
            .agg(F.max("dt_from_pdt").alias("minutes_late")))


def order_experience(t: Tables) -> DataFrame:
    """One row per platform order: lateness, customer contacts, money paid back, survey score and claims.

    Covers every market, date and status.  Orders that share market and code
    get equal values.  Counts and sums are 0 where an order has nothing to
    count; lateness, first contact and survey score are NULL.
    """
    contacts = (customer_contacts(t["contacts"])
                .groupBy("global_entity_id", F.col("order_id").alias("order_code"))
                .agg(F.count_distinct("contact_id").alias("customer_contacts"),
                     F.min("creation_timestamp").alias("first_contact_at")))
    refunds = t["refund_events"].groupBy(*ORDER).agg(
        money_sum("refund_value_local").alias("refund_value"), money_sum("comp_value_local").alias("comp_value"))
    surveys = (t["csat_responses"].groupBy("global_entity_id", F.col("pd_order_code").alias("order_code"))
               .agg(exact_mean("csat_score").alias("mean_csat")))
    claims = (t["claim_intents"].groupBy("global_entity_id", F.col("order_id").alias("order_code"))
              .agg(F.count("*").alias("claims")))
    rows = t["platform_orders"].select("id", "global_entity_id", F.col("code").alias("order_code"),
                                       F.col("ordered_at_date_local").alias("order_date"), "status_name")
    for side in (minutes_late(t["logistics_orders"]), contacts, refunds, surveys, claims):
        rows = rows.join(side, ORDER, "left")
    known = lambda name, none: F.coalesce(name, F.lit(none)).alias(name)
    return rows.select("id", *ORDER, "order_date", "status_name", "minutes_late", known("customer_contacts", 0),
                       "first_contact_at", known("refund_value", 0.0), known("comp_value", 0.0), "mean_csat",
                       known("claims", 0))


def store_order_experience(t: Tables, target: str) -> DataFrame:
    """Writes ``order_experience`` to ``target`` and returns the stored rows.

    The table is partitioned by order month.  A rerun replaces all stored
    rows, those of months without orders included.
    """
    rows = order_experience(t)
    stored = replace_dates(rows.withColumn("order_month", month_start("order_date")), target, "order_month")
    return stored.select(rows.columns)


def reorder_after_experience(t: Tables, as_of: dt.date = params.AS_OF, days: int = 30,
                             minutes: float = 40) -> DataFrame:
    """Share of orders that the customer followed up with another within ``days``.

    Orders are grouped by market, local month, and whether they came more than
    ``minutes`` late, failed, or were paid back.  Only orders that are at
    least ``days`` old on ``as_of`` count.  A later order may be in any market.

    An order's successor lies in the same period of ``days`` or in the next
    one.  So windows hold one customer's orders of one period, and an account
    with very many orders is spread over all periods.
    """
    period = days * 86_400_000_000  # microseconds
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ordered_at_utc"))
    orders = (t["platform_orders"].where(F.col("customer_uuid").isNotNull() & F.col("ordered_at_utc").isNotNull())
              .select("global_entity_id", F.col("code").alias("order_code"), "customer_uuid",
                      month_start("ordered_at_date_local").alias("month_start"), at.alias("at"),
                      flag(F.col("is_failed_order")).alias("is_failed"),
                      (F.col("ordered_at_utc") < F.lit(days_back(as_of, days)).cast("timestamp_ntz")).alias("counts"))
              .withColumn("block", F.floor(F.col("at") / period)))
    firsts = orders.groupBy("customer_uuid", (F.col("block") - 1).alias("block")).agg(F.min("at").alias("next_block"))
    later = Window.partitionBy("customer_uuid", "block").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    following = F.coalesce(F.min("at").over(later), F.col("next_block"))
    followed = (orders.join(firsts, ["customer_uuid", "block"], "left")
                .withColumn("reordered", flag(following - F.col("at") <= period)).where("counts"))
    late = (minutes_late(t["logistics_orders"]).where(F.col("minutes_late") > F.lit(float(minutes)))
            .select(*ORDER, F.lit(True).alias("late")))
    paid = (t["refund_events"].where((F.col("refund_value_local") > 0) | (F.col("comp_value_local") > 0))
            .select(*ORDER).distinct().withColumn("paid", F.lit(True)))
    return (followed.join(late, ORDER, "left").join(paid, ORDER, "left")
            .groupBy("global_entity_id", "month_start", flag(F.col("late")).alias("is_late"), "is_failed",
                     flag(F.col("paid")).alias("is_paid_back"))
            .agg(F.count("*").alias("orders"), F.count_if("reordered").alias("reordered"))
            .withColumn("reorder_rate", safe_ratio("reordered", "orders")))
