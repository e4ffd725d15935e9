"""Refund and compensation reports.

Every join here is on the order code, so Spark can hash-partition all
inputs of a report once on that key.  Money totals are exact decimal sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import MONEY, iso_week, money_sum, month_name, month_start, round_half_away, safe_ratio
from cxlens.functions.dates import days_back
from cxlens.operators.orders import is_valid_order, payment_class_by_title
from cxlens.operators.refunds import experiment_category, refund_percentage, refund_ratio, refunds_only
from cxlens.operators.support import customer_contacts, is_customer_stakeholder
from cxlens.sources import Tables, between_dates


def refund_band_orders(t: Tables, reasons=params.TOPPING_REASONS,
                       start: dt.date = dt.date(2023, 10, 1), end: dt.date = dt.date(2023, 12, 31),
                       lo: float = 32, hi: float = 33) -> DataFrame:
    """Topping complaints whose refund is about a third of the basket.

    One row per contact x refund event x order row: repeated contacts or
    order rows multiply, as in the source data.  No market filter.
    """
    contacts = (t["contacts"].where(F.col("local_contact_reason").isin(list(reasons)))
                .select("order_id", "local_contact_reason"))
    refunds = (t["refund_events"].where(between_dates("created_date_local", start, end))
               .select("order_code", "created_date_local", "refund_value_local"))
    orders = t["order_facts"].select("order_code", "gfv_gross_local")
    j = (contacts.join(refunds, contacts.order_id == refunds.order_code)
         .drop("order_code").join(orders, F.col("order_id") == orders.order_code))
    pct = refund_percentage(F.col("refund_value_local"), F.col("gfv_gross_local"))
    return (j.select("created_date_local", "order_id", "gfv_gross_local", "refund_value_local",
                     "local_contact_reason", pct.alias("refund_percentage"))
            .where(F.col("refund_percentage").between(F.lit(float(lo)), F.lit(float(hi)))))


def _claimed_not_received(t: Tables, entity: str, start: dt.date,
                          online=params.ONLINE_PAYMENT_TITLES) -> DataFrame:
    """Online gross orders whose customer reported a delivered order as not received."""
    claims = (customer_contacts(t["contacts"], entity, start)
              .where(F.col("contact_reason_l3") == F.lit(params.NOT_RECEIVED_REASON))
              .select(iso_week("created_date").alias("contact_week"), "order_id",
                      "contact_reason_l3")
              .distinct())
    orders = (t["order_facts"]
              .where((F.col("order_date") >= F.lit(start)) & F.col("is_gross_order")
                     & F.col("payment_type_title").isin(list(online)))
              .select("order_code", "order_date", "payment_type_title"))
    return claims.join(orders, claims.order_id == orders.order_code).drop("order_id")


def _positive_refunds(t: Tables, entity: str) -> DataFrame:
    return (refunds_only(t["refund_events"])
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("refund_value_local") > 0)))


def undelivered_online_refunds(t: Tables, entity: str = params.HOME,
                               as_of: dt.date = params.AS_OF, days: int = 60) -> DataFrame:
    """Refunded online orders whose customer said a delivered order never arrived."""
    start = days_back(as_of, days)
    claimed = _claimed_not_received(t, entity, start)
    refunds = _positive_refunds(t, entity).select("order_code", "order_date_local")
    j = claimed.join(refunds, "order_code")
    return j.select(iso_week("order_date_local").alias("week"), "order_code",
                    payment_class_by_title("payment_type_title").alias("payment_type_title"),
                    "contact_reason_l3")


def weekly_undelivered_refund_rate(t: Tables, entity: str = params.HOME,
                                   as_of: dt.date = params.AS_OF, days: int = 60) -> DataFrame:
    """Per ISO week of the order, the share of not-received online claims refunded."""
    start = days_back(as_of, days)
    claimed = (_claimed_not_received(t, entity, start)
               .select("order_code", iso_week("order_date").alias("week")).distinct())
    refunded = _positive_refunds(t, entity).select("order_code").distinct()
    flagged = claimed.join(refunded.withColumn("_r", F.lit(True)), "order_code", "left")
    return (flagged.groupBy("week")
            .agg(F.count("*").alias("claimed_orders"), F.count("_r").alias("refunded_orders"))
            .select("week", "claimed_orders", "refunded_orders",
                    safe_ratio(F.col("refunded_orders"), F.col("claimed_orders")).alias("refund_rate")))


def refund_cost_per_order(t: Tables, start: dt.date = dt.date(2023, 11, 1),
                          end: dt.date = dt.date(2024, 1, 31),
                          verticals=params.RETAIL_REFUND_VERTICALS,
                          flags=params.REFUND_COST_FLAGS) -> DataFrame:
    """Monthly retail refund and compensation cost per valid order.

    Months are named without the year, so a range over a year merges
    months of the same name.  Both sides aggregate to a handful of rows
    before they meet.
    """
    orders = (t["order_facts"]
              .where(between_dates("order_date", start, end) & is_valid_order())
              .groupBy(month_name("order_date").alias("month"))
              .agg(F.count_distinct("order_code").alias("orders")))
    ok = F.lit(True)
    for name in flags:
        ok = ok & F.col(name)
    cost = (t["refund_events"]
            .where(between_dates("order_date_local", start, end)
                   & F.col("vertical").isin(list(verticals)) & ok)
            .groupBy(month_name("order_date_local").alias("month"))
            .agg(money_sum(F.col("refund_value_local") + F.col("comp_value_local")).alias("cost")))
    return (cost.join(orders, "month")
            .select("month", round_half_away(safe_ratio(F.col("cost"), F.col("orders")), 2).alias("cpo")))


def _contacted_order_refunds(t: Tables, entity: str, start: dt.date, end: dt.date) -> DataFrame:
    orders = (t["order_facts"]
              .where(between_dates("order_date", start, end) & F.col("is_gross_order")
                     & F.col("order_code").isNotNull())
              .select("order_code", "gmv_gross_local", "status_code").distinct())
    contacted = (customer_contacts(t["contacts"], entity, start, end)
                 .select(F.col("order_id").alias("order_code")))
    orders = orders.join(contacted, "order_code", "left_semi")
    refunds = (_positive_refunds(t, entity).where(between_dates("created_date", start, end))
               .select("order_code", "created_date", "vertical", "refund_value_local"))
    return orders.join(refunds, "order_code")


def refund_to_order_ratio(t: Tables, entity: str = params.HOME,
                          start: dt.date = dt.date(2023, 10, 1),
                          end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Each refund of a contacted order as a fraction of the order's value."""
    j = _contacted_order_refunds(t, entity, start, end)
    return j.select(month_name("created_date").alias("month"), "order_code", "status_code",
                    "vertical", "refund_value_local", "gmv_gross_local",
                    refund_ratio(F.col("refund_value_local"), F.col("gmv_gross_local")).alias("refund_ratio"))


def refund_ratio_by_vertical_month(t: Tables, entity: str = params.HOME,
                                   start: dt.date = dt.date(2023, 10, 1),
                                   end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Refund and order-value totals per month and vertical of contacted orders.

    Two-level aggregate: per (month, vertical, order) first, so each
    order's value is counted once, then per (month, vertical).
    """
    j = _contacted_order_refunds(t, entity, start, end).withColumn("month", month_name("created_date"))
    per_order = (j.groupBy("month", "vertical", "order_code")
                 .agg(F.count("*").alias("_n"),
                      F.sum(F.col("refund_value_local").cast(MONEY)).alias("_refund"),
                      F.max(F.col("gmv_gross_local").cast(MONEY)).alias("_value")))
    return (per_order.groupBy("month", "vertical")
            .agg(F.sum("_n").alias("refunds"),
                 F.sum("_refund").cast("double").alias("refund_value"),
                 F.sum("_value").cast("double").alias("order_value"))
            .select("month", "vertical", "refunds", "refund_value", "order_value",
                    safe_ratio(F.col("refund_value"), F.col("order_value")).alias("ratio")))


def monthly_gross_orders(t: Tables, start: dt.date = dt.date(2023, 10, 1),
                         end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Distinct gross home-market orders per month name."""
    return (t["order_facts"]
            .where(between_dates("order_date", start, end) & F.col("is_gross_order"))
            .groupBy(month_name("order_date").alias("month"))
            .agg(F.count_distinct("order_code").alias("total_orders")))


def _compensations(t: Tables, entity: str, start: dt.date, end: dt.date) -> DataFrame:
    return (t["refund_events"]
            .where((F.col("event_type") == F.lit("compensation"))
                   & (F.col("global_entity_id") == F.lit(entity))
                   & between_dates("created_date", start, end)
                   & F.col("experiment_name").isNotNull() & F.col("experiment_id").isNotNull())
            .select(month_name("created_date").alias("month"), "order_code",
                    experiment_category("experiment_name").alias("customer_category"),
                    "comp_value_local"))


def compensation_categories(t: Tables, entity: str = params.HOME,
                            start: dt.date = dt.date(2023, 12, 1),
                            end: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Automatic compensations of a market, each labelled with a customer segment."""
    return _compensations(t, entity, start, end).drop("comp_value_local")


def compensation_category_summary(t: Tables, entity: str = params.HOME,
                                  start: dt.date = dt.date(2023, 12, 1),
                                  end: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """Monthly compensation counts and value per customer segment."""
    return (_compensations(t, entity, start, end)
            .groupBy("month", "customer_category")
            .agg(F.count("*").alias("events"), F.count_distinct("order_code").alias("orders"),
                 money_sum("comp_value_local").alias("value")))


def refund_shares(t: Tables) -> DataFrame:
    """Each refund as a share of its order's value (see ``operators.refunds``)."""
    from cxlens.operators.refunds import refund_shares as shares
    return shares(t["refund_events"], t["order_facts"])


def vendor_refund_rate(t: Tables, entity: str = params.HOME, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Refunded orders per valid order for each vendor, with the refunded value.

    Covers every valid order of the order facts (optionally those placed
    from ``start`` to ``end``).  Refund events are first reduced to one row
    per order (their exact money sum), then joined on the order code, so
    the join is keyed on orders, not on vendors; a vendor holding a large
    share of all orders only meets partially aggregated counts.
    """
    pred = is_valid_order() & F.col("vendor_code").isNotNull()
    if start is not None:
        pred = pred & (F.col("order_date") >= F.lit(start))
    if end is not None:
        pred = pred & (F.col("order_date") <= F.lit(end))
    orders = (t["order_facts"].where(pred)
              .select("vendor_code", "vendor_name", "order_code"))
    refunded = (refunds_only(t["refund_events"])
                .where((F.col("global_entity_id") == F.lit(entity)) & F.col("order_code").isNotNull()
                       & (F.col("refund_value_local") > F.lit(0)))
                .groupBy("order_code").agg(money_sum("refund_value_local").alias("refund_value")))
    per_order = (orders.groupBy("vendor_code", "order_code")
                 .agg(F.max("vendor_name").alias("vendor_name"))
                 .join(refunded, "order_code", "left"))
    return (per_order.groupBy("vendor_code")
            .agg(F.max("vendor_name").alias("vendor_name"),
                 F.count("*").alias("valid_orders"),
                 F.count("refund_value").alias("refunded_orders"),
                 F.coalesce(money_sum("refund_value"), F.lit(0.0)).alias("refund_value"))
            .select("vendor_code", "vendor_name", "valid_orders", "refunded_orders", "refund_value",
                    safe_ratio(F.col("refunded_orders"), F.col("valid_orders")).alias("refund_rate")))


def first_contact_reasons(contacts: DataFrame) -> DataFrame:
    """Per (market, order): the reason of its earliest customer contact.

    Earliest by creation time, then contact id.  A minimum over a struct is
    a partial aggregate, so the shuffle carries one row per order and map
    task however many contacts an order drew.
    """
    first = F.min(F.struct("creation_timestamp", "contact_id", "contact_reason_l3"))
    return (contacts.where(is_customer_stakeholder() & F.col("order_id").isNotNull())
            .groupBy("global_entity_id", F.col("order_id").alias("order_code"))
            .agg(first.alias("_f"))
            .select("global_entity_id", "order_code", F.col("_f.contact_reason_l3").alias("contact_reason")))


def refund_reason_mix(t: Tables) -> DataFrame:
    """Refund value and refunded orders per market, month and contact reason.

    An order's refunds are summed per market and month of the refund, and
    the order is labelled with the reason of its earliest customer contact
    (NULL when it drew none).  ``value_share`` is the reason's part of the
    market's refund value in that month.  The share is a window over the
    grouped result, which holds one row per market, month and reason.
    """
    per_order = (refunds_only(t["refund_events"])
                 .where(F.col("order_code").isNotNull() & (F.col("refund_value_local") > F.lit(0)))
                 .groupBy("global_entity_id", month_start("created_date").alias("month_start"), "order_code")
                 .agg(money_sum("refund_value_local").alias("refund_value")))
    labelled = per_order.join(first_contact_reasons(t["contacts"]), ["global_entity_id", "order_code"], "left")
    mix = (labelled.groupBy("global_entity_id", "month_start", "contact_reason")
           .agg(F.count("*").alias("refunded_orders"), money_sum("refund_value").alias("refund_value")))
    month = Window.partitionBy("global_entity_id", "month_start")
    return mix.select("global_entity_id", "month_start", "contact_reason", "refunded_orders", "refund_value",
                      safe_ratio(F.col("refund_value"), F.sum("refund_value").over(month)).alias("value_share"))
