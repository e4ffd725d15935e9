"""Delivery-quality reports: the seamless-delivery fact table and lateness.

Join layout of the fact table: logistics legs, platform orders, support
touches and stacking all meet on (market, order code), so one hash
partitioning on that key serves the three joins.  The market lookup is
small enough for Spark to broadcast.  First-order detection is joined to platform orders on
(customer, order time) before they meet the legs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import flag, minutes_between, safe_ratio, wall_clock, week_start
from cxlens.functions.dates import days_back, month_start_months_back, months_back
from cxlens.operators.delivery import (any_leg_late, country_thresholds, distance_class,
                                       leg_delay_minutes, order_timing_columns, primary_legs)
from cxlens.operators.orders import business_type_group, payment_class_by_code, vertical_group
from cxlens.operators.risk import first_claim_status
from cxlens.operators.support import (customer_contacts, recent_basket_updates,
                                      contact_touched_orders)
from cxlens.sources import Tables, between_dates
from cxlens.sources.stored import replace_dates, table_exists

SEAMLESS_COLUMNS = (
    "uuid", "ordered_at_local", "ordered_at_date_local", "global_entity_id", "lg_zone_id",
    "country", "order_code", "vertical_type", "payment_type_code_type", "delivery_distance",
    "is_stacked_order", "is_gross_order", "is_valid_order", "is_subscriber_order",
    "is_subscription_benefit_order", "is_corporate_order", "delivery_distance_in_meters", "dt",
    "pdt", "dt_from_pdt", "is_new_customers", "is_seamless_order", "is_non_seamless_order",
    "is_failed_order", "is_ticket_automation_order", "is_basket_updated_order", "is_sdd_dt_more",
    "is_order_not_on_time",
)


def first_order_flags(platform_orders: DataFrame, customer_profiles: DataFrame) -> DataFrame:
    """Each platform order with ``is_new_customers``: placed at the customer's first-order time."""
    firsts = (customer_profiles
              .select(F.col("uuid").alias("_cu"), F.col("first_order_all_at_utc").alias("_ft"))
              .where(F.col("_cu").isNotNull() & F.col("_ft").isNotNull())
              .distinct().withColumn("_hit", F.lit(True)))
    j = platform_orders.join(
        firsts, (platform_orders.customer_uuid == firsts._cu) & (platform_orders.ordered_at_utc == firsts._ft),
        "left")
    return j.withColumn("is_new_customers", flag(F.col("_hit"))).drop("_cu", "_ft", "_hit")


def customer_first_orders(platform_orders: DataFrame) -> DataFrame:
    """Earliest platform order time and order count of each customer."""
    return (platform_orders.where(F.col("customer_uuid").isNotNull())
            .groupBy("customer_uuid")
            .agg(F.min("ordered_at_utc").alias("first_order_all_at_utc"), F.count("*").alias("orders")))


def _seamless_rows(t: Tables, entity: str, entities, group: str, cutoff: dt.date | None,
                   late_minutes: float, early_minutes: float, long_dt_minutes: float,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    ents = list(entities)
    lo_all = t["logistics_orders"]
    lo_pred = F.col("entity.id").isin(ents)
    po_pred = (F.col("global_entity_id").isin(ents) & F.col("is_gross_order")
               & F.col("is_own_delivery"))
    if cutoff is not None:
        lo_pred = lo_pred & (F.col("created_date") >= F.lit(cutoff))
        po_pred = po_pred & (F.col("created_date_utc") >= F.lit(cutoff))
    window_start = cutoff or dt.date(1900, 1, 1)

    legs = (lo_all.where(lo_pred)
            .select(F.col("entity.id").alias("global_entity_id"),
                    F.col("platform_order_code").alias("order_code"),
                    F.col("zone_id").alias("lg_zone_id"), "country_code", "timezone", "created_at",
                    "created_date", "is_preorder", "timings",
                    F.explode_outer(primary_legs()).alias("_l")))

    markets = t["markets"]
    countries = (markets.where(F.col("management_entity") == F.lit(group))
                 .select("global_entity_id", F.col("name").alias("country")))
    thresholds = country_thresholds(markets)

    basket = (F.col("global_entity_id") == F.lit(entity)) & (F.size(recent_basket_updates(window_start)) > 0)
    session = ((F.col("global_entity_id") == F.lit(entity))
               & F.exists("helpcenter_events", lambda e: e["created_date"] >= F.lit(window_start)))
    orders = first_order_flags(
        t["platform_orders"].where(po_pred).select(
            "global_entity_id", F.col("code").alias("order_code"), "uuid", "customer_uuid",
            "ordered_at_utc", F.col("payment_type.code_type").alias("_code_type"),
            "is_gross_order", "is_valid_order", "is_failed_order", "is_subscriber_order",
            "is_subscription_benefit_order", "is_corporate_order", "business_type_apac",
            flag(basket).alias("is_basket_updated_order"), flag(session).alias("_self_service")),
        t["customer_profiles"])

    # Self-service sessions are read off the order row above, so only the
    # contacts are joined and the orders are scanned once.
    touched = contact_touched_orders(t["contacts"], entity, window_start).withColumn("_touched", F.lit(True))
    # Stacked deliveries summed over the order's primary legs.  A window over
    # the legs already read, partitioned by the order key, replaces a second
    # scan and aggregate of the logistics table; its hash partitioning is
    # the one the joins on that key below need, so it adds no shuffle.
    key = ["global_entity_id", "order_code"]
    legs = legs.withColumn("_stacked", F.sum("_l.leg.stacked_deliveries").over(Window.partitionBy(*key)))
    j = (legs.join(countries, "global_entity_id")
         .join(thresholds, "country_code", "left")
         .join(orders, key)
         .join(touched, key, "left"))

    tz = F.col("timezone")
    local = F.coalesce(wall_clock(F.col("_l.leg.rider_dropped_off_at"), tz), wall_clock(F.col("created_at"), tz))
    dist = F.col("_l.leg.delivery_distance")
    thr_m = F.col("distance_threshold_km") * F.lit(1000)
    actual = F.col("timings.actual_delivery_time")
    promised = F.col("timings.promised_delivery_time")
    delta = F.try_divide(actual - promised, F.lit(60))
    off_time = (delta > F.lit(float(late_minutes))) | (delta < F.lit(-float(early_minutes)))
    failed = F.col("is_failed_order")
    touched_c = F.col("_touched").isNotNull() | F.col("_self_service")
    basket_c = F.col("is_basket_updated_order")
    sdd = (dist <= thr_m) & ~F.col("is_preorder") & (F.try_divide(actual, F.lit(60)) > F.lit(float(long_dt_minutes)))
    non_seamless = flag(failed | touched_c | basket_c | off_time | sdd)
    cols: list[Column] = [
        F.col("uuid"), local.alias("ordered_at_local"), local.cast("date").alias("ordered_at_date_local"),
        F.col("global_entity_id"), F.col("lg_zone_id"), F.col("country"), F.col("order_code"),
        F.coalesce(F.col("business_type_apac"), F.lit("NULL")).alias("vertical_type"),
        payment_class_by_code(F.col("_code_type")).alias("payment_type_code_type"),
        distance_class(dist, F.col("distance_threshold_km")).alias("delivery_distance"),
        flag(F.col("_stacked") > F.lit(0)).alias("is_stacked_order"),
        F.col("is_gross_order"), F.col("is_valid_order"), F.col("is_subscriber_order"),
        F.col("is_subscription_benefit_order"), F.col("is_corporate_order"),
        dist.alias("delivery_distance_in_meters"), *order_timing_columns(),
        F.col("is_new_customers"),
        (~non_seamless).alias("is_seamless_order"), non_seamless.alias("is_non_seamless_order"),
        flag(failed).alias("is_failed_order"), touched_c.alias("is_ticket_automation_order"),
        basket_c.alias("is_basket_updated_order"), flag(sdd).alias("is_sdd_dt_more"),
        flag(off_time & ~failed).alias("is_order_not_on_time"),
    ]
    return j.select(*cols, *[F.col(c) for c in extra])


def seamless_delivery(t: Tables, entity: str = params.HOME,
                      entities=(params.HOME, params.SISTER), group: str = params.MANAGEMENT_GROUP,
                      as_of: dt.date = params.AS_OF, months: int = 6, late_minutes: float = 5,
                      early_minutes: float = 15, long_dt_minutes: float = 40,
                      sort: bool = False) -> DataFrame:
    """Order-level delivery-quality fact table with seven seamlessness flags.

    Covers the logistics orders of the home and sister markets since the
    first day of the month ``months`` back, for gross own-delivery orders of
    markets in the management group.  There is one row per primary leg
    (drop-off time and distance taken from that same leg) and one row for
    an order without a primary leg.  An order is non-seamless when it
    failed, drew a customer contact or self-service session, had its basket
    edited, was more than ``late_minutes`` late or ``early_minutes`` early,
    or was a short-distance, non-pre-order delivery over
    ``long_dt_minutes``.  Unknown conditions count as false.  Support and
    basket flags exist for the home market only.

    ``sort=True`` returns the rows by order uuid, descending, for a reader
    who pages through the table.  That is a range shuffle of the whole
    table, so it is off by default; a stored fact table needs no row order.
    """
    cutoff = month_start_months_back(as_of, months)
    rows = _seamless_rows(t, entity, entities, group, cutoff, late_minutes, early_minutes,
                          long_dt_minutes)
    return rows.orderBy(F.desc("uuid")) if sort else rows


def seamless_rate_daily(t: Tables, entity: str = params.HOME,
                        entities=(params.HOME, params.SISTER), group: str = params.MANAGEMENT_GROUP,
                        as_of: dt.date = params.AS_OF, months: int = 6) -> DataFrame:
    """Daily share of seamless orders per market, vertical and payment class.

    Rows of the fact table are first reduced to one per order (seamless
    only if every leg row is), dated by its earliest local drop-off date.
    Vertical and payment class are order-level, the same on every leg row.
    """
    facts = seamless_delivery(t, entity, entities, group, as_of, months)
    per_order = (facts.groupBy("global_entity_id", "order_code")
                 .agg(F.min("ordered_at_date_local").alias("date"),
                      F.max("vertical_type").alias("vertical_type"),
                      F.max("payment_type_code_type").alias("payment_type_code_type"),
                      F.bool_and("is_seamless_order").alias("seamless")))
    return (per_order.groupBy("global_entity_id", "date", "vertical_type", "payment_type_code_type")
            .agg(F.count("*").alias("orders"),
                 F.count(F.when(F.col("seamless"), True)).alias("seamless_orders"))
            .withColumn("seamless_rate", F.col("seamless_orders") / F.col("orders")))


def first_order_seamless_gap(t: Tables, entity: str = params.HOME,
                             entities=(params.HOME, params.SISTER), group: str = params.MANAGEMENT_GROUP,
                             as_of: dt.date = params.AS_OF, months: int = 6) -> DataFrame:
    """Seamless share of customers' first orders against their repeat orders, per market and ISO week.

    Fact-table rows are reduced to one per order as for the daily rate
    (seamless only if every leg row is; week of the earliest local
    drop-off date).  ``seamless_gap`` is the first-order minus the
    repeat-order share; a share is NULL for a week without such orders.
    """
    facts = seamless_delivery(t, entity, entities, group, as_of, months)
    per_order = (facts.groupBy("global_entity_id", "order_code")
                 .agg(week_start(F.min("ordered_at_date_local")).alias("week_start"),
                      F.bool_or("is_new_customers").alias("first"),
                      F.bool_and("is_seamless_order").alias("seamless")))
    first, repeat = F.col("first"), ~F.col("first")
    counts = (per_order.groupBy("global_entity_id", "week_start")
              .agg(F.count(F.when(first, True)).alias("first_orders"),
                   F.count(F.when(first & F.col("seamless"), True)).alias("_first_seamless"),
                   F.count(F.when(repeat, True)).alias("repeat_orders"),
                   F.count(F.when(repeat & F.col("seamless"), True)).alias("_repeat_seamless")))
    first_rate = safe_ratio(F.col("_first_seamless"), F.col("first_orders"))
    repeat_rate = safe_ratio(F.col("_repeat_seamless"), F.col("repeat_orders"))
    return counts.select("global_entity_id", "week_start", "first_orders",
                         first_rate.alias("first_order_seamless_rate"), "repeat_orders",
                         repeat_rate.alias("repeat_order_seamless_rate"),
                         (first_rate - repeat_rate).alias("seamless_gap"))


def refresh_seamless_delivery(t: Tables, target: str, entity: str = params.HOME,
                              entities=(params.HOME, params.SISTER),
                              group: str = params.MANAGEMENT_GROUP, as_of: dt.date = params.AS_OF,
                              months: int = 6) -> DataFrame:
    """Recompute the trailing window of the stored fact table in place.

    The stored table at ``target`` is partitioned by the logistics creation
    date, the column the window is defined on.  Every date of the window is
    replaced, also one that has no rows any more, and dates before the cutoff
    are left untouched (see ``sources.stored``).  An absent table is first
    built from the whole history.
    """
    cutoff = month_start_months_back(as_of, months) if table_exists(t.spark, target) else None
    rows = _seamless_rows(t, entity, entities, group, cutoff, 5, 15, 40, extra=("created_date",))
    return replace_dates(rows, target, "created_date", cutoff)


def cancellations_near_pickup(t: Tables, entity: str = params.HOME, zone: str = params.HOME_ZONE,
                              as_of: dt.date = params.AS_OF, days: int = 10, minutes: int = 5,
                              statuses=params.PICKUP_CANCEL_STATUSES) -> DataFrame:
    """Cancelled orders whose status changed within ``minutes`` of a rider pickup.

    The gap is the absolute whole-minute difference, before or after the
    pickup, between the local pickup time and the status change.
    """
    start = days_back(as_of, days)
    base = (t["platform_orders"]
            .where((F.col("global_entity_id") == F.lit(entity)) & (F.col("created_date_utc") >= F.lit(start))
                   & F.col("is_gross_order") & F.col("status_name").isin(list(statuses)))
            .select("ordered_at_date_local", "code", "status_updated_at_local", "status_name")
            .distinct())
    legs = (t["logistics_orders"]
            .where((F.col("entity.id") == F.lit(entity)) & (F.col("created_date") >= F.lit(start)))
            .select("platform_order_code",
                    F.explode(F.transform("deliveries", lambda d: d["rider_picked_up_at"])).alias("_pick")))
    j = base.join(legs, base.code == legs.platform_order_code)
    picked = wall_clock(F.col("_pick"), zone)
    gap = F.abs(minutes_between(picked, F.col("status_updated_at_local")))
    return (j.select("ordered_at_date_local", "code", "status_updated_at_local", "status_name",
                     F.date_format(picked, "HH:mm:ss.SSSSSS").alias("picked_up_time"),
                     gap.alias("time_difference"))
            .where(F.col("time_difference") <= F.lit(minutes)))


def _late_retail_orders(t: Tables, entity: str, cutoff: dt.date, minutes: float) -> DataFrame:
    retail = [params.DARKSTORE_VERTICAL, *params.SHOP_VERTICALS]
    return (t["logistics_orders"]
            .where((F.col("entity.id") == F.lit(entity)) & (F.col("created_date") >= F.lit(cutoff))
                   & F.col("vendor.vertical_type").isin(retail) & any_leg_late(minutes, strict=True))
            .select("created_date", F.col("platform_order_code").alias("order_id"),
                    F.col("vendor.vertical_type").alias("_vertical")))


def late_retail_csat(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                     months: int = 6, minutes: float = 40) -> DataFrame:
    """Survey scores of very late retail orders whose customer contacted support."""
    cutoff = months_back(as_of, months)
    late = _late_retail_orders(t, entity, cutoff, minutes)
    contacted = customer_contacts(t["contacts"], entity, cutoff).select("order_id")
    late = late.join(contacted, "order_id", "left_semi")
    csat = (t["csat_responses"]
            .where((F.col("global_entity_id") == F.lit(entity)) & (F.col("created_date_local") >= F.lit(cutoff)))
            .select(F.col("pd_order_code").alias("order_id"), "csat_score"))
    return late.join(csat, "order_id", "left").select("created_date", "order_id", "csat_score").distinct()


def late_retail_incidents(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                          months: int = 6, minutes: float = 40) -> DataFrame:
    """Very late retail orders with a customer contact, vertical group, reason and first claim status."""
    cutoff = months_back(as_of, months)
    late = _late_retail_orders(t, entity, cutoff, minutes)
    contacts = customer_contacts(t["contacts"], entity, cutoff).select("order_id", "contact_reason_l3")
    claims = first_claim_status(t["claim_intents"], entity, cutoff).select("order_id", "exploit_status")
    return (late.join(contacts, "order_id").join(claims, "order_id", "left")
            .select("created_date", "order_id", vertical_group(F.col("_vertical")).alias("vertical"),
                    "contact_reason_l3", "exploit_status")
            .distinct())


def campaign_delay_refunds(t: Tables, entity: str = params.HOME,
                           start: dt.date = dt.date(2023, 3, 23), end: dt.date = dt.date(2023, 4, 21),
                           minutes: float = 20, reasons=params.LATENESS_REASONS) -> DataFrame:
    """Late online-paid orders of a campaign period with a lateness complaint and a refund.

    All four inputs are bounded to the campaign dates and joined on the
    order code.
    """
    orders = (t["order_facts"]
              .where(between_dates("order_date", start, end) & F.col("is_gross_order")
                     & F.col("is_online_payment") & ~F.col("is_subscriber_order"))
              .select("order_date", "order_code", "status_name", "payment_type_title",
                      business_type_group().alias("business_type_apac")))
    promised = F.col("timings.promised_delivery_time")
    legs = (t["logistics_orders"]
            .where((F.col("entity.id") == F.lit(entity)) & between_dates("created_date", start, end))
            .select(F.col("platform_order_code").alias("order_code"), promised.alias("_p"),
                    F.explode(F.transform("deliveries", lambda d: d["timings"]["actual_delivery_time"])).alias("_a")))
    delay = leg_delay_minutes(F.col("_a"), F.col("_p"))
    legs = (legs.where(delay >= F.lit(float(minutes)))
            .select("order_code", (F.col("_a") / F.lit(60.0)).alias("dt"),
                    (F.col("_p") / F.lit(60.0)).alias("pdt"), delay.alias("delay_in_min")))
    reason = F.col("contact_reason_l3")
    contacts = (t["contacts"]
                .where(between_dates("created_date", start, end) & (F.col("stakeholder") == F.lit("Customer"))
                       & (reason.isin(list(reasons)) | F.lower(reason).contains("delay")))
                .select(F.col("order_id").alias("order_code"), "contact_reason_l3"))
    refunds = (t["refund_events"]
               .where((F.col("global_entity_id") == F.lit(entity)) & (F.col("event_type") == F.lit("refund"))
                      & between_dates("created_date", start, end))
               .select("order_code", F.col("refund_value_local").alias("refund_amount_local")))
    return (orders.join(legs, "order_code").join(contacts, "order_code").join(refunds, "order_code")
            .select("order_date", "order_code", "status_name", "payment_type_title", "business_type_apac",
                    "dt", "pdt", "delay_in_min", "contact_reason_l3", "refund_amount_local")
            .distinct())


def zone_hour_delay_profile(t: Tables, thresholds=params.LATE_LEG_THRESHOLDS) -> DataFrame:
    """Share of primary legs past each lateness threshold, per market, zone and local hour.

    The hour is that of the order's creation on the market's local clock;
    a leg's lateness is its delivery time against the order's promise, in
    minutes, and counts when strictly above the threshold.  Legs without
    a known lateness are left out.  Counts are partially aggregated before
    the shuffle, so a busy zone and hour costs one row per map task.
    """
    legs = (t["logistics_orders"]
            .select(F.col("entity.id").alias("global_entity_id"), "zone_id",
                    F.hour(wall_clock(F.col("created_at"), F.col("timezone"))).alias("local_hour"),
                    F.col("timings.promised_delivery_time").alias("_promised"),
                    F.explode(primary_legs()).alias("_l")))
    delay = leg_delay_minutes(F.col("_l.leg.timings.actual_delivery_time"), F.col("_promised"))
    timed = legs.select("global_entity_id", "zone_id", "local_hour", delay.alias("_delay")).where(
        F.col("_delay").isNotNull())
    counts = [F.count(F.when(F.col("_delay") > F.lit(m), True)).alias(f"legs_over_{m}") for m in thresholds]
    grouped = timed.groupBy("global_entity_id", "zone_id", "local_hour").agg(
        F.count("*").alias("primary_legs"), *counts)
    shares = [safe_ratio(F.col(f"legs_over_{m}"), F.col("primary_legs")).alias(f"share_over_{m}")
              for m in thresholds]
    return grouped.select("global_entity_id", "zone_id", "local_hour", "primary_legs",
                          *[f"legs_over_{m}" for m in thresholds], *shares)
