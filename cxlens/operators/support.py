"""Support-side operators: contacts, self-service, basket edits, chats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import join_nonempty, utc_date


def customer_contacts(contacts: DataFrame, entity: str | None = None,
                      start: dt.date | None = None, end: dt.date | None = None,
                      stakeholder: str = "Customer") -> DataFrame:
    """Contacts raised by the customer (exact stakeholder spelling), scoped."""
    pred = F.col("stakeholder") == F.lit(stakeholder)
    if entity is not None:
        pred = pred & (F.col("global_entity_id") == F.lit(entity))
    if start is not None:
        pred = pred & (F.col("created_date") >= F.lit(start))
    if end is not None:
        pred = pred & (F.col("created_date") <= F.lit(end))
    return contacts.where(pred)


def is_customer_stakeholder(col: str = "stakeholder") -> Column:
    """The contact was raised by the customer, in any case and with stray spaces.

    Matches 'Customer', 'customer' and 'CUSTOMER ', not 'Customer Care'.
    """
    return F.lower(F.trim(F.col(col))) == F.lit("customer")


def contacted_orders(contacts: DataFrame) -> DataFrame:
    """Per (market, order code): the distinct customer contacts on that order.

    Contacts without an order are general questions and are left out.  The
    distinct count runs in two partial phases (order and contact, then
    order), so an order with very many contacts is reduced on the map side.
    """
    return (contacts
            .where(is_customer_stakeholder() & F.col("order_id").isNotNull())
            .groupBy("global_entity_id", F.col("order_id").alias("order_code"))
            .agg(F.count_distinct("contact_id").alias("contacts")))


def contact_touched_orders(contacts: DataFrame, entity: str, cutoff: dt.date) -> DataFrame:
    """Distinct (market, order) with a contact since the cutoff by any kind of customer."""
    return (contacts
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("created_date") >= F.lit(cutoff))
                   & F.lower(F.col("stakeholder")).contains("customer"))
            .select("global_entity_id", F.col("order_id").alias("order_code")).distinct())


def support_touched_orders(contacts: DataFrame, platform_orders: DataFrame,
                           entity: str, cutoff: dt.date) -> DataFrame:
    """Distinct (market, order) with a customer contact or a self-service session.

    A contact counts when its stakeholder contains 'customer' in any case.
    Self-service sessions are an array on the platform order; the order
    counts when one of them is on or after the cutoff.
    """
    from_contacts = contact_touched_orders(contacts, entity, cutoff)
    from_sessions = (platform_orders
                     .where((F.col("global_entity_id") == F.lit(entity))
                            & F.exists("helpcenter_events",
                                       lambda e: e["created_date"] >= F.lit(cutoff)))
                     .select("global_entity_id", F.col("code").alias("order_code")))
    return from_contacts.unionByName(from_sessions).distinct()


def recent_basket_updates(cutoff: dt.date) -> Column:
    """Basket edits of the row whose UTC date is on or after the cutoff."""
    return F.filter("basket_updates", lambda u: utc_date(u["created_at_utc"]) >= F.lit(cutoff))


def basket_edited_orders(platform_orders: DataFrame, entity: str, cutoff: dt.date) -> DataFrame:
    """Orders with a basket edit since the cutoff, the latest edit and the edit count.

    Edits live in an array on the order row, so this is a per-row filter
    with no shuffle.
    """
    edits = recent_basket_updates(cutoff)
    return (platform_orders
            .where(F.col("global_entity_id") == F.lit(entity))
            .select("global_entity_id", F.col("id").alias("order_id"), edits.alias("_e"))
            .where(F.size("_e") > 0)
            .select("global_entity_id", "order_id",
                    F.array_max(F.transform("_e", lambda u: u["created_at_utc"])).alias("last_update_at"),
                    F.size("_e").cast("long").alias("updates")))


def latency_bucket(seconds: str | Column, buckets=params.LATENCY_BUCKETS,
                   overflow: str = params.LATENCY_OVERFLOW) -> Column:
    """Label of the delivery-to-contact gap; unknown gaps fall in the last bucket."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    expr = None
    for upper, label in buckets:
        cond = s <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(overflow))


def latency_bucket_rank(label: str | Column, buckets=params.LATENCY_BUCKETS) -> Column:
    """Display position of a bucket label (overflow last)."""
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for pos, (_, name) in enumerate(buckets):
        cond = lab == F.lit(name)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(len(buckets)))


URL_PATTERN = r"https?://\S+"


def chat_evidence(chats: DataFrame, entity: str, start: dt.date,
                  host: str = params.ATTACHMENT_HOST) -> DataFrame:
    """Per chat: the transcript, links in the subject and attachment messages.

    Messages are an array on the chat row; all three texts are array
    functions on that row, in message order, so no shuffle is needed.
    """
    msgs = F.transform("message_history", lambda m: m["content"])
    with_host = F.filter(msgs, lambda m: m.contains(host))
    return (chats
            .where((F.col("global_entity_id") == F.lit(entity))
                   & (F.col("created_date") >= F.lit(start)))
            .select(F.col("chat_id").alias("id"),
                    F.col("contact_reason_l3").alias("ccr3"),
                    F.col("content").alias("chat_subject"),
                    F.col("order_id").alias("order_code"),
                    join_nonempty(msgs, " ").alias("chat"),
                    F.regexp_extract_all("content", F.lit(URL_PATTERN), 0).alias("picture_link_subject"),
                    join_nonempty(with_host, " , ").alias("picture_link_content")))
