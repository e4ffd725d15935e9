"""Support-contact reports: latency histogram, reachability, daily counts, contact rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import iso_week, safe_ratio, seconds_between, utc_date, utc_wall_clock, week_start
from cxlens.functions.dates import days_back
from cxlens.operators.delivery import order_timings
from cxlens.operators.orders import business_type_group
from cxlens.operators.support import (contacted_orders, customer_contacts, is_customer_stakeholder,
                                      latency_bucket, latency_bucket_rank)
from cxlens.sources import Tables


def contact_latency(order_facts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every (order row, contact) pair with its latency bucket.

    The gap is delivery minus contact creation in whole seconds, reading the
    local delivery wall clock as if it were UTC.
    """
    orders = order_facts.select("order_code", "order_delivered_at_local")
    c = contacts.select("order_id", "creation_timestamp", "vertical", "contact_reason_l3")
    j = orders.join(c, orders.order_code == c.order_id)
    s = seconds_between(F.col("order_delivered_at_local"), utc_wall_clock(F.col("creation_timestamp")))
    return j.select("vertical", "contact_reason_l3", latency_bucket(s).alias("time_frame"))


def contact_latency_histogram(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                              days: int = 90) -> DataFrame:
    """Customer contacts by vertical, reason and delivery-to-contact time, in bucket order.

    Counts are partially aggregated before the shuffle; the final sort runs
    over the small grouped result.
    """
    contacts = customer_contacts(t["contacts"], entity, days_back(as_of, days))
    counts = (contact_latency(t["order_facts"], contacts)
              .groupBy("vertical", "contact_reason_l3", "time_frame")
              .agg(F.count("*").alias("count")))
    return counts.orderBy(latency_bucket_rank("time_frame"))


def _unreachable_customers(t: Tables, week: Column, entity: str, as_of: dt.date, days: int, reasons,
                           status: str) -> DataFrame:
    start = days_back(as_of, days)
    orders = (t["order_facts"]
              .where((F.col("order_date") >= F.lit(start)) & F.col("is_gross_order")
                     & (F.col("status_name") == F.lit(status)))
              .select(week.alias("week"), "order_code", "customer_code"))
    contacts = (t["contacts"]
                .where((F.col("global_entity_id") == F.lit(entity)) & (F.col("created_date") >= F.lit(start))
                       & F.col("contact_reason_l3").isin(list(reasons)))
                .select(F.col("order_id").alias("order_code"), "contact_id"))
    profiles = (t["customer_profiles"].where(F.col("global_entity_id") == F.lit(entity))
                .select(F.col("code").alias("customer_code"), "mobile_country_code", "mobile_number"))
    return (orders.join(contacts, "order_code").join(profiles, "customer_code")
            .select("week", "order_code", "customer_code", "contact_id", "mobile_country_code",
                    "mobile_number")
            .distinct())


def unreachable_customer_phones(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                                days: int = 80, reasons=params.REACHABILITY_REASONS,
                                status: str = params.LOGISTICS_CANCELLATION) -> DataFrame:
    """Phone details of customers behind logistics cancellations with reachability contacts."""
    return _unreachable_customers(t, iso_week("order_date"), entity, as_of, days, reasons, status)


def unreachable_phone_origins(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                              days: int = 80, reasons=params.REACHABILITY_REASONS,
                              status: str = params.LOGISTICS_CANCELLATION, local_code: str = "880") -> DataFrame:
    """Weekly share of local and foreign phone numbers among the customers nobody could reach.

    A customer counts once per week of the order date.  The country code
    decides by its digits alone; one without digits is unknown.
    """
    digits = F.regexp_replace(F.coalesce("mobile_country_code", F.lit("")), "[^0-9]", "")
    customers = (_unreachable_customers(t, week_start("order_date"), entity, as_of, days, reasons, status)
                 .groupBy(F.col("week").alias("week_start"), "customer_code").agg(F.max(digits).alias("code")))
    local, unknown = F.col("code") == F.lit(local_code), F.col("code") == F.lit("")
    counts = customers.groupBy("week_start").agg(
        F.count("*").alias("customers"), F.count_if(local).alias("local_customers"),
        F.count_if(~local & ~unknown).alias("foreign_customers"), F.count_if(unknown).alias("unknown_customers"))
    return counts.withColumn("foreign_share", safe_ratio(
        F.col("foreign_customers"), F.col("local_customers") + F.col("foreign_customers")))


def contact_reason_counts_daily(t: Tables) -> DataFrame:
    """Daily contacts per market, normalised stakeholder and reason."""
    return (t["contacts"]
            .groupBy("global_entity_id", "created_date",
                     F.lower(F.trim(F.col("stakeholder"))).alias("stakeholder"), "contact_reason_l3")
            .agg(F.count_distinct("contact_id").alias("contacts"), F.count("*").alias("rows")))


def weekly_contact_rate(t: Tables) -> DataFrame:
    """Customer contact rate per market, ISO week of the local order date and vertical group.

    ``valid_orders`` counts the valid platform orders, ``contacted_orders``
    those with at least one customer contact, ``contacts`` the distinct
    customer contacts on them; ``contact_rate`` is contacted over valid
    orders, ``contacts_per_order`` contacts over valid orders.  Kitchens and
    concepts count as restaurants.  Contacts are reduced to one row per order before the keyed
    join, and the counts are partially aggregated before the final small
    shuffle.
    """
    orders = (t["platform_orders"].where(F.col("is_valid_order"))
              .select("global_entity_id", F.col("code").alias("order_code"),
                      week_start("ordered_at_date_local").alias("week_start"),
                      business_type_group().alias("vertical_group")))
    j = orders.join(contacted_orders(t["contacts"]), ["global_entity_id", "order_code"], "left")
    return (j.groupBy("global_entity_id", "week_start", "vertical_group")
            .agg(F.count("*").alias("valid_orders"),
                 F.count("contacts").alias("contacted_orders"),
                 F.coalesce(F.sum("contacts"), F.lit(0)).alias("contacts"))
            .select("global_entity_id", "week_start", "vertical_group", "valid_orders",
                    "contacted_orders", "contacts",
                    safe_ratio(F.col("contacted_orders"), F.col("valid_orders")).alias("contact_rate"),
                    safe_ratio(F.col("contacts"), F.col("valid_orders")).alias("contacts_per_order")))


def lateness_band(minutes: str | Column, bounds=params.LATENESS_BANDS) -> Column:
    """Band of an order's minutes past its promise; each band includes its upper bound.

    At or before the promise is 'on time'; past the last bound is
    'over <bound>'; an order without timings is 'unknown'.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    expr = F.when(m.isNull(), F.lit("unknown")).when(m <= F.lit(0), F.lit("on time"))
    lower = 0
    for upper in bounds:
        expr = expr.when(m <= F.lit(upper), F.lit(f"{lower}-{upper}"))
        lower = upper
    return expr.otherwise(F.lit(f"over {lower}"))


def lateness_band_rank(label: str | Column, bounds=params.LATENESS_BANDS) -> Column:
    """Position of a lateness band label: on time first, unknown last."""
    c = F.col(label) if isinstance(label, str) else label
    labels = ["on time"] + [f"{lo}-{hi}" for lo, hi in zip((0, *bounds), bounds)] + [f"over {bounds[-1]}"]
    expr = F.when(c == F.lit("unknown"), F.lit(len(labels) + 1))
    for i, name in enumerate(labels, start=1):
        expr = expr.when(c == F.lit(name), F.lit(i))
    return expr


def lateness_contact_rate(t: Tables) -> DataFrame:
    """Share of completed deliveries that drew a customer contact, per market and lateness band.

    Lateness is the order's actual minus promised delivery time.  An order
    counts once per market and band; ``contact_rate`` is contacted over
    completed orders.
    """
    timings = (order_timings(t["logistics_orders"].where(F.col("order_status") == F.lit("completed")))
               .select("global_entity_id", F.col("platform_order_code").alias("order_code"),
                       lateness_band("dt_from_pdt").alias("lateness_band"))
               .distinct())
    contacted = contacted_orders(t["contacts"]).select("global_entity_id", "order_code",
                                                       F.lit(True).alias("_contacted"))
    j = timings.join(contacted, ["global_entity_id", "order_code"], "left")
    return (j.groupBy("global_entity_id", "lateness_band")
            .agg(F.count("*").alias("orders"), F.count("_contacted").alias("contacted_orders"))
            .select("global_entity_id", "lateness_band",
                    lateness_band_rank("lateness_band").alias("band_rank"), "orders",
                    "contacted_orders",
                    safe_ratio(F.col("contacted_orders"), F.col("orders")).alias("contact_rate")))


def repeat_contact_rate(t: Tables, within: str = "24 hours") -> DataFrame:
    """Share of contacted orders whose customer came back about the same order soon after.

    Per (market, order) with a customer contact: the first contact's time,
    and the distinct customer contacts raised within ``within`` of it; the
    order is a repeat when there are at least two.  Orders are counted in
    the ISO week (UTC) of their first contact.  Both steps are keyed on
    the order, so no group is larger than one order's contacts.
    """
    key = ["global_entity_id", "order_code"]
    c = (t["contacts"].where(is_customer_stakeholder() & F.col("order_id").isNotNull())
         .select("global_entity_id", F.col("order_id").alias("order_code"), "contact_id",
                 "creation_timestamp")
         .distinct())
    soon = (c.withColumn("first_at", F.min("creation_timestamp").over(Window.partitionBy(*key)))
            .where(F.col("creation_timestamp") <= F.col("first_at") + F.expr(f"INTERVAL {within}")))
    per_order = soon.groupBy(*key, "first_at").agg(F.count_distinct("contact_id").alias("_n"))
    return (per_order.groupBy("global_entity_id", week_start(utc_date("first_at")).alias("week_start"))
            .agg(F.count("*").alias("contacted_orders"),
                 F.count(F.when(F.col("_n") >= F.lit(2), True)).alias("repeat_orders"))
            .select("global_entity_id", "week_start", "contacted_orders", "repeat_orders",
                    safe_ratio(F.col("repeat_orders"), F.col("contacted_orders")).alias("repeat_rate")))
