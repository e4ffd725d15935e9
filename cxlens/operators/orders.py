"""Order classification rules: validity, payment class, vertical groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params


def is_valid_order(status_code: str | Column = "status_code",
                   decline_reason: str | Column = "decline_reason_title",
                   statuses=params.VALID_STATUS_CODES,
                   reason: str = params.NEVER_RECEIVED_REASON) -> Column:
    """A delivered status, or a decline saying the order never arrived.

    Three-valued: a NULL status with a non-matching reason is NULL, which
    ``where`` drops like false.
    """
    s = F.col(status_code) if isinstance(status_code, str) else status_code
    r = F.col(decline_reason) if isinstance(decline_reason, str) else decline_reason
    return s.isin(list(statuses)) | r.contains(reason)


def valid_orders(order_facts: DataFrame) -> DataFrame:
    """Distinct valid home-market orders, as used by cost ratios."""
    return (order_facts
            .where(is_valid_order())
            .select("order_code", "order_date", "customer_code", "status_code",
                    "decline_reason_title")
            .distinct())


def payment_class_by_title(title: str | Column = "payment_type_title",
                           online=params.ONLINE_PAYMENT_TITLES,
                           cash: str = params.CASH_PAYMENT_TITLE) -> Column:
    """'OP' for online titles, 'COD' for cash on delivery, otherwise NULL."""
    t = F.col(title) if isinstance(title, str) else title
    return F.when(t.isin(list(online)), F.lit("OP")).when(t == F.lit(cash), F.lit("COD"))


def payment_class_by_code(code_type: str | Column = "payment_type.code_type",
                          cash_codes=params.CASH_PAYMENT_CODES) -> Column:
    """'COD' for cash codes; everything else, unknown included, is 'OP'."""
    c = F.col(code_type) if isinstance(code_type, str) else code_type
    return F.when(c.isin(list(cash_codes)), F.lit("COD")).otherwise(F.lit("OP"))


def vertical_group(vertical: str | Column, shops=params.SHOP_VERTICALS,
                   darkstore: str = params.DARKSTORE_VERTICAL) -> Column:
    """Dark stores become 'dmart', shop verticals 'shops'; others pass through."""
    v = F.col(vertical) if isinstance(vertical, str) else vertical
    return (F.when(v == F.lit(darkstore), F.lit("dmart"))
            .when(v.isin(list(shops)), F.lit("shops"))
            .otherwise(v))


def business_type_group(business_type: str | Column = "business_type_apac") -> Column:
    """Kitchens and concepts are reported as restaurants."""
    b = F.col(business_type) if isinstance(business_type, str) else business_type
    return F.when(b.isin("kitchens", "concepts"), F.lit("restaurants")).otherwise(b)


def payment_classes(order_facts: DataFrame, platform_orders: DataFrame,
                    entity: str = params.HOME) -> DataFrame:
    """Both payment classes of every home order: by title and by method code."""
    facts = order_facts.select("order_code", "payment_type_title").distinct()
    codes = (platform_orders
             .where(F.col("global_entity_id") == F.lit(entity))
             .select(F.col("code").alias("order_code"),
                     F.col("payment_type.code_type").alias("code_type")))
    return (facts.join(codes, "order_code", "left")
            .select("order_code",
                    payment_class_by_title("payment_type_title").alias("by_title"),
                    payment_class_by_code(F.col("code_type")).alias("by_code")))
