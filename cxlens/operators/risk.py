"""Fraud-review operators: red-flag claims and per-customer history features.

Every per-customer feature is an aggregate keyed on the customer code.
Distinct counts are planned by Spark as two-phase aggregates (first keyed
on customer and order, then on customer), so one very active customer does
not land in a single task before it is reduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.functions import exact_mean, safe_ratio
from cxlens.operators.orders import is_valid_order


def red_flag_test() -> Column:
    """Some attempt holds a filter result that is exactly 'true' and 'red'."""
    return F.exists("claim_attempts", lambda a: F.exists(
        a["filter_results"],
        lambda f: (f["filter_result"] == F.lit("true")) & (f["filter_color"] == F.lit("red"))))


def red_flag_claims(claim_intents: DataFrame, entity: str, start: dt.date | None = None,
                    reason: str = "Post-Delivery") -> DataFrame:
    """Distinct post-delivery claims of a market that tripped a red filter."""
    pred = ((F.col("global_entity_id") == F.lit(entity))
            & (F.col("contact_reason_l1") == F.lit(reason)) & red_flag_test())
    if start is not None:
        pred = pred & (F.col("created_date_localtime") >= F.lit(start))
    return (claim_intents.where(pred)
            .select("created_date_localtime", "order_id", "customer_id", "exploit_status")
            .distinct())


def first_claim_status(claim_intents: DataFrame, entity: str, cutoff: dt.date) -> DataFrame:
    """Status of each order's earliest claim (by date, then claim id).

    A minimum over a (date, claim id, status) struct is a partial
    aggregate, unlike a ranking window, so the shuffle carries one row per
    order and map task.
    """
    first = F.min(F.struct("created_date", "claim_id", "exploit_status"))
    return (claim_intents
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("created_date") >= F.lit(cutoff)))
            .groupBy("order_id").agg(first.alias("_f"))
            .select("order_id", F.col("_f.exploit_status").alias("exploit_status"),
                    F.col("_f.created_date").alias("first_claim_date")))


def customer_order_history(order_facts: DataFrame, start: dt.date) -> DataFrame:
    """Per customer: distinct valid orders, dark-store share and mean order value.

    Order rows with the same code are copies, so after the distinct each
    order appears once and plain counts are distinct counts.
    """
    orders = (order_facts
              .where((F.col("order_date") >= F.lit(start)) & is_valid_order()
                     & F.col("customer_code").isNotNull())
              .select("customer_code", "order_code", "business_type_apac", "gmv_gross_local")
              .distinct())
    dmart = F.when(F.col("business_type_apac") == F.lit("dmart"), F.col("order_code"))
    return (orders.groupBy("customer_code")
            .agg(F.count("*").alias("orders"),
                 F.count(dmart).alias("_dmart"),
                 exact_mean("gmv_gross_local").alias("avg_gmv"))
            .select("customer_code", "orders",
                    safe_ratio(F.col("_dmart"), F.col("orders")).alias("darkstore_share"),
                    "avg_gmv"))


def snapshot_on(snapshots: str | Column, day: dt.date) -> Column:
    """The snapshot element of exactly one day, or NULL (no fallback)."""
    s = F.col(snapshots) if isinstance(snapshots, str) else snapshots
    return F.try_element_at(F.filter(s, lambda x: x["snapshot_date_utc"] == F.lit(day)), F.lit(1))


def linked_account_count(snapshots: str, day: dt.date) -> Column:
    """Aggregate: the largest associated-account count of the day's snapshot over a customer's rows.

    NULL when no row of the customer holds a snapshot of that day; several
    profile rows of one customer resolve to one value, whatever their order.
    """
    return F.max(snapshot_on(snapshots, day)["associated_customer_count"])


def customer_linked_accounts(customer_profiles: DataFrame, entity: str, day: dt.date) -> DataFrame:
    """Associated-account count from one snapshot day; absent without that day."""
    snap = snapshot_on("snapshots", day)
    return (customer_profiles
            .where((F.col("global_entity_id") == F.lit(entity)) & snap.isNotNull())
            .groupBy(F.col("code").alias("customer_code"))
            .agg(linked_account_count("snapshots", day).alias("associated_customer_count")))


def customer_refunded_orders(refund_events: DataFrame, entity: str, start: dt.date) -> DataFrame:
    """Distinct refunded or compensated orders per customer, placed since ``start``."""
    return (refund_events
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("order_date_local") >= F.lit(start))
                   & F.col("customer_code").isNotNull())
            .groupBy("customer_code")
            .agg(F.count_distinct("order_code").alias("refunded_orders")))


def customer_refund_rate(refund_events: DataFrame, history: DataFrame, entity: str,
                         start: dt.date) -> DataFrame:
    """Refunded orders over valid orders; NULL when there are no valid orders."""
    refunded = customer_refunded_orders(refund_events, entity, start)
    return (refunded.join(history.select("customer_code", "orders"), "customer_code", "left")
            .select("customer_code", "refunded_orders",
                    safe_ratio(F.col("refunded_orders"), F.col("orders")).alias("refund_rate")))


def customer_incidents(contacts: DataFrame, entity: str, start: dt.date) -> DataFrame:
    """Distinct contacts per customer (stakeholder id) since ``start``."""
    return (contacts
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("created_date") >= F.lit(start))
                   & F.col("stakeholder_id").isNotNull())
            .groupBy(F.col("stakeholder_id").alias("customer_code"))
            .agg(F.count_distinct("contact_id").alias("incidents")))


def customer_incident_rate(contacts: DataFrame, history: DataFrame, entity: str,
                           start: dt.date) -> DataFrame:
    """Contacts per valid order; NULL when there are no valid orders."""
    inc = customer_incidents(contacts, entity, start)
    return (inc.join(history.select("customer_code", "orders"), "customer_code", "left")
            .select("customer_code", "incidents",
                    safe_ratio(F.col("incidents"), F.col("orders")).alias("incident_rate")))


def customer_contact_details(customer_profiles: DataFrame, entity: str) -> DataFrame:
    """Name and phone of customers with a profile in the market."""
    return (customer_profiles
            .where(F.col("global_entity_id") == F.lit(entity))
            .select(F.col("code").alias("customer_code"), F.col("name").alias("customer_name"),
                    "mobile_country_code", "mobile_number")
            .distinct())


def order_basket_values(platform_orders: DataFrame, entity: str, start: dt.date) -> DataFrame:
    """Initial basket value of the market's platform orders since ``start``."""
    return (platform_orders
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("created_date_utc") >= F.lit(start))
                   & F.col("initial_gfv_local").isNotNull())
            .select(F.col("code").alias("order_code"), "uuid", "initial_gfv_local"))


def customer_risk_features(customer_profiles: DataFrame, order_facts: DataFrame,
                           refund_events: DataFrame, contacts: DataFrame, entity: str,
                           history_start: dt.date, snapshot_day: dt.date) -> DataFrame:
    """One row per market customer with the review sheet's history features.

    All feature tables are keyed on the customer code; the left joins run
    on that one key, so Spark can reuse a single hash partitioning.  The
    customer list and the linked-account count come from one aggregate
    over the profiles, so that table is read once.
    """
    customers = (customer_profiles.where(F.col("global_entity_id") == F.lit(entity))
                 .groupBy(F.col("code").alias("customer_code"))
                 .agg(linked_account_count("snapshots", snapshot_day).alias("associated_customer_count")))
    history = customer_order_history(order_facts, history_start)
    refunds = customer_refund_rate(refund_events, history, entity, history_start)
    incidents = customer_incident_rate(contacts, history, entity, history_start)
    return (customers
            .join(history, "customer_code", "left")
            .join(refunds.select("customer_code", "refund_rate"), "customer_code", "left")
            .join(incidents.select("customer_code", "incident_rate"), "customer_code", "left")
            .select("customer_code", "orders", "darkstore_share", "avg_gmv",
                    "associated_customer_count", "refund_rate", "incident_rate"))
