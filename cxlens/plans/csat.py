"""Survey (CSAT) reports beside fraud-claim status and delivery lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import month_start
from cxlens.operators.delivery import order_timings
from cxlens.sources import Tables, between_dates


def csat_by_claim_status(t: Tables, entity: str = params.HOME,
                         start: dt.date = dt.date(2023, 11, 1),
                         end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Survey scores of one market beside the status of every claim on the order."""
    csat = (t["csat_responses"]
            .where((F.col("global_entity_id") == F.lit(entity)) & between_dates("response_date_local", start, end))
            .select("ticket_id", "response_date_local", "ccr3", "csat_score", "pd_order_code"))
    claims = t["claim_intents"].select("order_id", "exploit_status")
    return (csat.join(claims, csat.pd_order_code == claims.order_id)
            .select("ticket_id", "response_date_local", "ccr3", "csat_score", "exploit_status"))


def csat_claim_status_comparison(t: Tables, entities=(params.HOME, "OTHER_SG"),
                                 start: dt.date = dt.date(2023, 11, 1),
                                 end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Mean survey score by claim status, side by side for several markets."""
    parts = [csat_by_claim_status(t, e, start, end).withColumn("global_entity_id", F.lit(e))
             for e in entities]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("global_entity_id", "exploit_status")
            .agg(F.count("*").alias("responses"), F.count("csat_score").alias("scored"),
                 F.avg("csat_score").alias("mean_csat")))


def order_csat_comments(csat_responses: DataFrame, entity: str, start: dt.date) -> DataFrame:
    """All survey comments of each order since ``start``, sorted and joined by a space."""
    from cxlens.functions import sorted_join
    return (csat_responses
            .where((F.col("global_entity_id") == F.lit(entity)) & (F.col("created_date_utc") >= F.lit(start)))
            .groupBy(F.col("pd_order_code").alias("order_code"))
            .agg(sorted_join("customer_comments", " ").alias("csat_comments")))


def lateness_class(minutes: str | Column, very_late: float = 40) -> Column:
    """'on time' at or before the promise, 'very late' past ``very_late`` minutes, else 'late'."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (F.when(m <= F.lit(0), F.lit("on time"))
            .when(m > F.lit(very_late), F.lit("very late"))
            .when(m.isNotNull(), F.lit("late")))


def vendor_lateness_csat(t: Tables, entity: str = params.HOME, very_late: float = 40) -> DataFrame:
    """Mean survey score per vendor and order month for on-time, late and very late orders.

    Lateness is the order's actual minus promised delivery time; orders
    without timings are left out.  Each survey response counts once per
    vendor and month of its order, and ``csat_gap`` is the on-time minus
    the very-late mean.  Responses, order lateness and order vendors are
    all keyed on the order code and joined on it; the per-vendor counts
    and sums are partially aggregated, so a vendor holding a large share
    of the orders only meets per-task partial rows.
    """
    responses = (t["csat_responses"]
                 .where((F.col("global_entity_id") == F.lit(entity)) & F.col("csat_score").isNotNull()
                        & F.col("pd_order_code").isNotNull())
                 .select("ticket_id", F.col("pd_order_code").alias("order_code"), "csat_score"))
    lateness = (order_timings(t["logistics_orders"].where(F.col("entity.id") == F.lit(entity)))
                .select(F.col("platform_order_code").alias("order_code"),
                        lateness_class("dt_from_pdt", very_late).alias("lateness"))
                .where(F.col("lateness").isNotNull()).distinct())
    vendors = (t["order_facts"].where(F.col("vendor_code").isNotNull())
               .select("order_code", "vendor_code", month_start("order_date").alias("month_start"),
                       "vendor_name")
               .groupBy("order_code", "vendor_code", "month_start")
               .agg(F.max("vendor_name").alias("vendor_name")))
    j = responses.join(lateness, "order_code").join(vendors, "order_code")
    aggs = []
    for label, name in (("on time", "on_time"), ("late", "late"), ("very late", "very_late")):
        score = F.when(F.col("lateness") == F.lit(label), F.col("csat_score"))
        aggs += [F.count(score).alias(f"{name}_responses"), F.avg(score).alias(f"{name}_csat")]
    return (j.groupBy("vendor_code", "month_start")
            .agg(F.max("vendor_name").alias("vendor_name"), *aggs)
            .select("vendor_code", "vendor_name", "month_start",
                    "on_time_responses", "on_time_csat", "late_responses", "late_csat",
                    "very_late_responses", "very_late_csat",
                    (F.col("on_time_csat") - F.col("very_late_csat")).alias("csat_gap")))
