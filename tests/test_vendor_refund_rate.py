"""Vendor refund rate over hand-built orders and refund events."""

import datetime as dt

from cxlens.plans.refunds import vendor_refund_rate
from cxlens.sources import Tables

ORDERS = ("order_code string, order_date date, vendor_code string, vendor_name string, "
          "status_code bigint, decline_reason_title string")
EVENTS = "order_code string, global_entity_id string, event_type string, refund_value_local double"


def _tables(spark):
    d1, d2 = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    orders = spark.createDataFrame([
        ("o1", d1, "v1", "Shop", 621, None), ("o1", d1, "v1", "Shop", 621, None),  # exact repeat
        ("o2", d2, "v1", "Shop", 612, None),
        ("o3", d1, "v1", "Shop", 64, "Customer never received the order"),
        ("o4", d1, "v1", "Shop", 64, None),                                        # not valid
        ("o5", d2, "v2", None, 68, None), ("o6", d2, None, None, 621, None),
    ], ORDERS)
    events = spark.createDataFrame([
        ("o1", "HOME_BD", "refund", 10.1), ("o1", "HOME_BD", "refund", 0.2),
        ("o2", "HOME_BD", "compensation", 5.0), ("o3", "SISTER_BD", "refund", 7.0),
        ("o4", "HOME_BD", "refund", 3.0), ("o5", "HOME_BD", "refund", 0.0),
    ], EVENTS)
    return Tables.of(spark, order_facts=orders, refund_events=events)


def test_counts_each_valid_order_once_and_only_refunds(spark):
    got = {r["vendor_code"]: tuple(r)[1:] for r in vendor_refund_rate(_tables(spark)).collect()}
    assert got == {"v1": ("Shop", 3, 1, 10.3, 1 / 3), "v2": (None, 1, 0, 0.0, 0.0)}


def test_date_range_keeps_orders_placed_inside_it(spark):
    df = vendor_refund_rate(_tables(spark), start=dt.date(2024, 2, 1))
    got = {r["vendor_code"]: (r["valid_orders"], r["refunded_orders"]) for r in df.collect()}
    assert got == {"v1": (1, 0), "v2": (1, 0)}
    df = vendor_refund_rate(_tables(spark), end=dt.date(2024, 1, 31))
    got = {r["vendor_code"]: (r["valid_orders"], r["refunded_orders"]) for r in df.collect()}
    assert got == {"v1": (2, 1)}
