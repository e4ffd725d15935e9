"""Delivery-side operators over logistics orders and their rider legs.

Legs are an array column.  Per-order work uses array functions on the row
itself (no shuffle); only rules that combine several rows group or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.functions import wall_clock


def indexed_legs(deliveries: str | Column = "deliveries") -> Column:
    """The legs array with each element's 0-based position attached."""
    d = F.col(deliveries) if isinstance(deliveries, str) else deliveries
    return F.transform(d, lambda leg, i: F.struct(i.cast("long").alias("leg_index"),
                                                  leg.alias("leg")))


def primary_legs(deliveries: str | Column = "deliveries") -> Column:
    """Indexed legs flagged primary (a NULL flag is not primary)."""
    return F.filter(indexed_legs(deliveries), lambda x: F.coalesce(x["leg"]["is_primary"], F.lit(False)))


def leg_delay_minutes(leg_actual: Column, promised: Column) -> Column:
    """Leg lateness in minutes: ``leg actual / 60 - order promised / 60``.

    Kept as a difference of the two quotients: in doubles it is not the
    same number as ``(actual - promised) / 60`` and threshold tests on
    whole minutes depend on the shape.
    """
    return leg_actual / F.lit(60.0) - promised / F.lit(60.0)


def leg_delays(logistics_orders: DataFrame) -> DataFrame:
    """One row per leg with its delivery time, the order's promise and the delay."""
    legs = logistics_orders.select(
        F.col("entity.id").alias("global_entity_id"), "platform_order_code", "created_date",
        F.col("timings.promised_delivery_time").alias("_promised"),
        F.explode(indexed_legs()).alias("_l"))
    actual = F.col("_l.leg.timings.actual_delivery_time")
    promised = F.col("_promised")
    return legs.select(
        "global_entity_id", "platform_order_code", "created_date",
        F.col("_l.leg_index").alias("leg_index"),
        F.col("_l.leg.is_primary").alias("is_primary"),
        (actual / F.lit(60.0)).alias("dt"),
        (promised / F.lit(60.0)).alias("pdt"),
        leg_delay_minutes(actual, promised).alias("delay_in_min"))


def order_timing_columns() -> list[Column]:
    """Order-level actual, promised and lateness minutes."""
    actual = F.col("timings.actual_delivery_time")
    promised = F.col("timings.promised_delivery_time")
    return [(actual / F.lit(60)).alias("dt"),
            (promised / F.lit(60)).alias("pdt"),
            ((actual - promised) / F.lit(60)).alias("dt_from_pdt")]


def order_timings(logistics_orders: DataFrame) -> DataFrame:
    """One row per logistics order with dt, pdt and dt_from_pdt in minutes."""
    return logistics_orders.select(
        F.col("entity.id").alias("global_entity_id"), "platform_order_code", "created_date",
        *order_timing_columns())


def stacked_orders(logistics_orders: DataFrame, entities, cutoff: dt.date) -> DataFrame:
    """Stacked deliveries summed over primary legs, per market and order.

    The sum is partially aggregated before the shuffle on the order key.
    """
    ents = [entities] if isinstance(entities, str) else list(entities)
    legs = (logistics_orders
            .where((F.col("created_date") >= F.lit(cutoff)) & F.col("entity.id").isin(ents))
            .select(F.col("entity.id").alias("global_entity_id"),
                    F.col("platform_order_code").alias("order_code"),
                    F.explode(primary_legs()).alias("_l")))
    return (legs.groupBy("global_entity_id", "order_code")
            .agg(F.sum("_l.leg.stacked_deliveries").alias("stacked_deliveries_count"))
            .withColumn("is_stacked_order",
                        F.coalesce(F.col("stacked_deliveries_count") > 0, F.lit(False))))


def local_order_times(logistics_orders: DataFrame) -> DataFrame:
    """Local drop-off time and date per primary leg, else the order's creation."""
    rows = logistics_orders.select(
        F.col("entity.id").alias("global_entity_id"), "platform_order_code", "timezone",
        "created_at", F.explode_outer(primary_legs()).alias("_l"))
    local = F.coalesce(wall_clock(F.col("_l.leg.rider_dropped_off_at"), F.col("timezone")),
                       wall_clock(F.col("created_at"), F.col("timezone")))
    return rows.select(
        "global_entity_id", "platform_order_code",
        F.col("_l.leg_index").alias("leg_index"),
        local.alias("ordered_at_local"),
        local.cast("date").alias("ordered_at_date_local"))


def country_thresholds(markets: DataFrame) -> DataFrame:
    """Long-distance limit (km) per country code, one row per country."""
    return (markets.groupBy("country_code")
            .agg(F.max("distance_threshold_km").alias("distance_threshold_km")))


def distance_class(distance_m: Column, threshold_km: Column) -> Column:
    """'Long Distance' above the country's limit; otherwise, unknowns included, short."""
    return (F.when(distance_m > threshold_km * F.lit(1000), F.lit("Long Distance"))
            .otherwise(F.lit("Short Distance")))


def distance_classes(logistics_orders: DataFrame, markets: DataFrame) -> DataFrame:
    """Distance class of each primary leg against its country's threshold.

    ``markets`` is a lookup of one row per market.
    """
    legs = logistics_orders.select(
        F.col("entity.id").alias("global_entity_id"), "platform_order_code", "country_code",
        F.explode(primary_legs()).alias("_l"))
    joined = legs.join(country_thresholds(markets), "country_code", "left")
    dist = F.col("_l.leg.delivery_distance")
    return joined.select(
        "global_entity_id", "platform_order_code",
        F.col("_l.leg_index").alias("leg_index"),
        dist.alias("delivery_distance_in_meters"),
        distance_class(dist, F.col("distance_threshold_km")).alias("delivery_distance"))


def any_leg_late(minutes: float, strict: bool = True) -> Column:
    """Some leg is more than (or, with ``strict=False``, at least) ``minutes`` late."""
    promised = F.col("timings.promised_delivery_time")

    def late(leg):
        d = leg_delay_minutes(leg["timings"]["actual_delivery_time"], promised)
        return d > F.lit(float(minutes)) if strict else d >= F.lit(float(minutes))
    return F.exists(F.col("deliveries"), late)
