"""Refund, compensation and item-list operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import round_half_away, sorted_join


def refunds_only(refund_events: DataFrame) -> DataFrame:
    return refund_events.where(F.col("event_type") == F.lit("refund"))


def refund_percentage(refund: Column, basket: Column) -> Column:
    """Refund as a percentage of the basket; NULL for a zero or unknown basket."""
    return F.try_divide(refund, basket) * F.lit(100)


def refund_ratio(refund: Column, order_value: Column, places: int = 4) -> Column:
    """Refund as a fraction of the order value, rounded; NULL for a zero value."""
    return round_half_away(F.try_divide(refund, order_value), places)


def refund_shares(refund_events: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Each refund beside every order row of its order, as a share of the order."""
    ev = refunds_only(refund_events).select("event_id", "order_code", "refund_value_local")
    of = order_facts.select("order_code", "gfv_gross_local", "gmv_gross_local")
    j = ev.join(of, "order_code")
    return j.select(
        "event_id", "order_code", "refund_value_local", "gfv_gross_local", "gmv_gross_local",
        refund_percentage(F.col("refund_value_local"), F.col("gfv_gross_local")).alias("refund_percentage"),
        refund_ratio(F.col("refund_value_local"), F.col("gmv_gross_local")).alias("refund_ratio"))


def experiment_category(name: str | Column = "experiment_name",
                        rules=params.EXPERIMENT_CATEGORIES) -> Column:
    """Customer segment of a compensation experiment: first substring match wins."""
    n = F.col(name) if isinstance(name, str) else name
    expr = None
    for pattern, label in rules:
        cond = n.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def order_sku_lists(order_items: DataFrame, start: dt.date) -> DataFrame:
    """SKUs of each order since ``start``, sorted and joined with ', ', repeats kept."""
    return (order_items
            .where(F.col("order_date_local") >= F.lit(start))
            .groupBy("order_code")
            .agg(sorted_join("sku", ", ").alias("sku"), F.count("*").alias("sku_count")))
