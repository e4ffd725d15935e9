"""Refunds that deserve a second look: overpaid orders, costly items, missing complaints, account rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import MONEY, money_sum, month_start, safe_ratio
from cxlens.operators.linking import linked_account_groups
from cxlens.operators.refunds import refunds_only
from cxlens.operators.support import customer_contacts
from cxlens.sources import Tables

ORDER = ["global_entity_id", "order_code"]


def over_refunded_orders(t: Tables, entity: str = params.HOME) -> DataFrame:
    """Orders that were paid back more than they were worth, with the excess.

    Refunds and compensations of all dates add up.  Orders of unknown value
    are left out; an order of value 0 with anything paid back is in.
    """
    refund, compensation = F.col("refund_value_local"), F.col("comp_value_local")
    paid = (t["refund_events"].where(F.col("global_entity_id") == F.lit(entity)).groupBy("order_code")
            .agg(F.count_if((refund > 0) | (compensation > 0)).alias("events"),
                 F.sum(refund.cast(MONEY) + compensation.cast(MONEY)).alias("paid")))
    orders = (t["order_facts"].where(F.col("gmv_gross_local").isNotNull()).groupBy("order_code")
              .agg(F.max(F.struct("gmv_gross_local", "customer_code")).alias("order")))
    excess = F.round(F.col("paid") - F.col("order.gmv_gross_local").cast(MONEY), 2).cast("double")
    return (paid.join(orders, "order_code")
            .select("order_code", "order.customer_code", "events", F.col("paid").cast("double").alias("paid_back"),
                    F.col("order.gmv_gross_local").alias("order_value"), excess.alias("excess"))
            .where(F.col("excess") > 0))


def sku_refund_rate(t: Tables, entity: str = params.HOME) -> DataFrame:
    """Refunded share of the orders with each item, and its lift over the share of all retail orders.

    An item counts once per order, and a refunded order counts once.  Items
    that were never refunded stay, with rate 0.  The join is keyed on orders,
    so an item that is in a large part of them only meets partial counts.
    """
    refunded = (t["refund_events"].where((F.col("global_entity_id") == F.lit(entity)) & (F.col("refund_value_local") > 0))
                .select("order_code").distinct().withColumn("refunded", F.lit(True)))
    with_flag = lambda orders: orders.join(refunded, "order_code", "left")
    items = t["order_items"]
    overall = with_flag(items.select("order_code").distinct()).select(safe_ratio(F.count("refunded"), F.count("*")))
    return (with_flag(items.select("order_code", "sku").distinct()).groupBy("sku")
            .agg(F.count("*").alias("orders"), F.count("refunded").alias("refunded_orders"))
            .withColumn("refund_rate", safe_ratio("refunded_orders", "orders"))
            .withColumn("lift", safe_ratio(F.col("refund_rate"), overall.scalar())))


def _reason(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def refund_complaint_audit(t: Tables) -> DataFrame:
    """Refund money per market, month and booked reason, by whether a customer's complaint backs the reason.

    ``backing`` is 'same reason' if a customer contact on the order names the
    booked reason, 'other reason' if there are only other contacts, and 'no
    complaint' without any.  Case and outer spaces of reasons don't matter.
    An order's complaints are reduced to its set of reasons before the join,
    so a refund is never multiplied.
    """
    refunds = (refunds_only(t["refund_events"]).where(F.col("refund_value_local") > 0)
               .select("event_id", *ORDER, month_start("created_date").alias("month_start"), "refund_value_local"))
    booked = t["refund_reasons"].select("event_id", _reason("refund_reason").alias("refund_reason"))
    complaints = (customer_contacts(t["contacts"]).where(F.col("order_id").isNotNull())
                  .groupBy("global_entity_id", F.col("order_id").alias("order_code"))
                  .agg(F.collect_set(_reason("contact_reason_l3")).alias("complaints")))
    backing = (F.when(F.array_contains("complaints", F.col("refund_reason")), "same reason")
               .when(F.col("complaints").isNotNull(), "other reason").otherwise("no complaint"))
    return (refunds.join(booked, "event_id", "left").join(complaints, ORDER, "left")
            .groupBy("global_entity_id", "month_start", "refund_reason", backing.alias("backing"))
            .agg(F.count("*").alias("refunds"), money_sum("refund_value_local").alias("refund_value")))


def linked_group_refunds(t: Tables) -> DataFrame:
    """Orders and refunds of each group of accounts that share a phone number, per market.

    Accounts that stand alone are groups of one.  Refunds are summed per order
    code before they meet the groups, and each group's refunded orders are
    reduced to order codes, so every refund counts once however many members
    share a profile.  Orders without a refund are only counted.
    """
    market = "global_entity_id"
    accounts = linked_account_groups(t["customer_profiles"]).checkpoint()
    members = (t["customer_profiles"].select(market, F.col("code").alias("customer_code"), F.col("uuid").alias("customer_uuid"))
               .join(accounts, [market, "customer_code"]).select(market, "group_id", "customer_uuid").distinct())
    refunds = (t["refund_events"].where(F.col("refund_value_local") > 0).groupBy(*ORDER)
               .agg(money_sum("refund_value_local").alias("refund_value")))
    orders = (t["platform_orders"].select(market, "customer_uuid", F.col("code").alias("order_code"))
              .join(members, [market, "customer_uuid"]).join(refunds, ORDER, "left")
              .groupBy(market, "group_id", F.when(F.col("refund_value").isNotNull(), F.col("order_code")).alias("refunded_code"))
              .agg(F.count("*").alias("n"), F.max("refund_value").alias("refund_value"))
              .groupBy(market, "group_id")
              .agg(F.sum("n").alias("orders"), F.sum(F.when(F.col("refund_value").isNotNull(), F.col("n"))).alias("refunded_orders"),
                   money_sum("refund_value").alias("refund_value")))
    known = lambda name, none: F.coalesce(name, F.lit(none)).alias(name)
    groups = accounts.where(F.col("customer_code") == F.col("group_id"))  # a group's id is the code of one member
    return (groups.join(orders, [market, "group_id"], "left")
            .select(market, "group_id", "group_size", known("orders", 0), known("refunded_orders", 0), known("refund_value", 0.0),
                    safe_ratio(F.coalesce("refunded_orders", F.lit(0)), F.col("orders")).alias("refund_rate")))
