"""Dark-store order dossier: refunds, item list and chat evidence per order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import money_sum, safe_ratio, week_start
from cxlens.functions.dates import days_back
from cxlens.operators.refunds import order_sku_lists
from cxlens.operators.support import chat_evidence
from cxlens.sources import Tables


def darkstore_order_dossier(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                            days: int = 14, item_days: int = 20,
                            host: str = params.ATTACHMENT_HOST) -> DataFrame:
    """Recent dark-store orders with refund total, SKU list and support-chat evidence.

    Refund totals and SKU lists are aggregated per order before the joins,
    and every join is on the order code.  One row per order and chat.
    """
    start = days_back(as_of, days)
    orders = (t["order_facts"]
              .where((F.col("order_date") >= F.lit(start)) & F.col("is_gross_order")
                     & (F.lower(F.col("vertical_type")) == F.lit(params.DARKSTORE_VERTICAL)))
              .select("order_date", "order_code", "vendor_code", "vendor_name").distinct())
    codes = orders.select("order_code")
    # Restrict the refund and item tables to the dossier's orders before
    # aggregating them; the semi-join, the aggregate and the final joins
    # all share one hash partitioning on the order code.
    refunds = (t["refund_events"].join(codes, "order_code", "left_semi").groupBy("order_code")
               .agg(money_sum(F.col("refund_value_local") + F.col("comp_value_local")).alias("total_refund_amount")))
    items = t["order_items"].join(codes, "order_code", "left_semi")
    skus = order_sku_lists(items, days_back(as_of, item_days)).select("order_code", "sku")
    chats = chat_evidence(t["chats"], entity, start, host)
    return (orders.join(refunds, "order_code", "left").join(skus, "order_code", "left")
            .join(chats, "order_code", "left")
            .select("order_date", "order_code", "vendor_code", "vendor_name", "total_refund_amount", "sku",
                    "id", "chat_subject", "ccr3", "picture_link_subject", "picture_link_content", "chat"))


def darkstore_cancellation_rate(t: Tables, customer_status: str = params.CUSTOMER_CANCELLATION,
                                logistics_status: str = params.LOGISTICS_CANCELLATION) -> DataFrame:
    """Share of each dark store's gross orders per week that the customer or logistics cancelled.

    Repeated rows of an order count once; weeks without cancellations stay.
    """
    orders = (t["order_facts"]
              .where(F.col("is_gross_order") & (F.lower("vertical_type") == F.lit("darkstores")))
              .select("vendor_code", week_start("order_date").alias("week_start"), "order_code", "status_name")
              .distinct())
    counts = (orders.groupBy("vendor_code", "week_start")
              .agg(F.count("*").alias("orders"),
                   F.count_if(F.col("status_name") == F.lit(customer_status)).alias("customer_cancelled"),
                   F.count_if(F.col("status_name") == F.lit(logistics_status)).alias("logistics_cancelled")))
    return counts.withColumn("cancellation_rate", safe_ratio(
        F.col("customer_cancelled") + F.col("logistics_cancelled"), F.col("orders")))
