"""Refund audits worked out by hand: exact repayment, repeated items and matching complaints."""

import datetime as dt
import re

from cxlens.plans.refund_audits import linked_group_refunds, over_refunded_orders, refund_complaint_audit, sku_refund_rate
from cxlens.sources import Tables

DAY = dt.date(2024, 1, 20)
EVENTS = ("event_id string, global_entity_id string, order_code string, event_type string, created_date date, "
          "refund_value_local double, comp_value_local double")


def test_only_orders_paid_back_beyond_their_value(spark):
    events = spark.createDataFrame([
        ("e1", "HOME_BD", "full", "refund", DAY, 10.0, 0.0), ("e2", "HOME_BD", "over", "refund", DAY, 10.0, 0.0),
        ("e3", "HOME_BD", "over", "compensation", DAY, 0.0, 0.1), ("e4", "HOME_BD", "free", "refund", DAY, 1.0, 0.0),
        ("e5", "HOME_BD", "unknown", "refund", DAY, 1.0, 0.0), ("e6", "OTHER_SG", "full", "refund", DAY, 5.0, 0.0)], EVENTS)
    orders = spark.createDataFrame([("full", "c", 10.0), ("over", None, 10.0), ("over", None, 10.0), ("free", "c", 0.0), ("unknown", "c", None)],
                                   "order_code string, customer_code string, gmv_gross_local double")
    got = sorted(map(tuple, over_refunded_orders(Tables.of(spark, refund_events=events, order_facts=orders)).collect()))
    assert got == [("free", "c", 1, 1.0, 0.0, 1.0), ("over", None, 2, 10.1, 10.0, 0.1)]


def test_items_count_once_per_order(spark):
    events = spark.createDataFrame([(f"e{k}", "HOME_BD", "o1", "refund", DAY, 2.0, 0.0) for k in range(2)], EVENTS)
    items = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o2", "a"), ("o3", "b"), ("o4", "b")], "order_code string, sku string")
    rate = lambda e: sorted(map(tuple, sku_refund_rate(Tables.of(spark, refund_events=e, order_items=items)).collect()))
    assert rate(events) == [("a", 2, 1, 0.5, 2.0), ("b", 2, 0, 0.0, 0.0)]
    assert rate(events.limit(0)) == [("a", 2, 0, 0.0, None), ("b", 2, 0, 0.0, None)]


def test_a_complaint_backs_only_its_own_reason(spark):
    events = spark.createDataFrame([(f"e{k}", "M", f"o{k}", "refund", DAY, 2.0, 0.0) for k in range(1, 5)], EVENTS)
    reasons = spark.createDataFrame([("e1", "Missing item "), ("e2", "late"), ("e3", "late")], "event_id string, refund_reason string")
    contacts = spark.createDataFrame([
        ("M", "o1", "Customer", "missing item"), ("M", "o1", "Customer", "late"), ("M", "o2", "Customer", None),
        ("M", "o3", "Rider", "late"), ("M", "o4", "Customer", None)],
        "global_entity_id string, order_id string, stakeholder string, contact_reason_l3 string")
    got = {tuple(r)[2:] for r in refund_complaint_audit(Tables.of(
        spark, refund_events=events, refund_reasons=reasons, contacts=contacts)).collect()}
    assert got == {("missing item", "same reason", 1, 2.0), ("late", "other reason", 1, 2.0),
                   ("late", "no complaint", 1, 2.0), (None, "other reason", 1, 2.0)}


def test_refunds_of_a_group_count_once_and_orders_meet_them_in_one_shuffle(spark):
    """Members with one profile, order codes used twice, in one group and in two, and rows without phone, profile or customer."""
    # Made-up phone numbers for the test.
    profiles = spark.createDataFrame([
        ("b", "M", "u1", "+1", "55-5"), ("a", "M", "u1", "+1", "555"), ("a", "M", "u1", "+1", "555"), ("c", "M", "u2", "+1", "555"),
        ("d", "M", "u3", None, "555"), ("e", "M", None, "+1", "777"), ("a", "N", "u1", "+1", "555")],
        "code string, global_entity_id string, uuid string, mobile_country_code string, mobile_number string")
    orders = spark.createDataFrame([
        ("M", "o1", "u1"), ("M", "o1", "u2"), ("M", "o1", "u3"), ("M", "o2", "u1"), ("M", "o3", "u3"), ("M", None, "u3"), ("M", "o1", None), ("M", "o1", "u9")],
        "global_entity_id string, code string, customer_uuid string")
    events = spark.createDataFrame([("e1", "M", "o1", "refund", DAY, 2.0, 0.0), ("e2", "M", "o1", "refund", DAY, 3.0, 0.0), ("e3", "M", "o2", "refund", DAY, 0.0, 4.0),
                                    ("e4", "M", None, "refund", DAY, 9.0, 0.0), ("e5", "N", "o2", "refund", DAY, 9.0, 0.0)], EVENTS)
    broadcasts = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(broadcasts)
    spark.conf.set(broadcasts, "-1")
    try:
        found = linked_group_refunds(Tables.of(spark, customer_profiles=profiles, platform_orders=orders, refund_events=events))
        assert sorted(map(tuple, found.collect())) == [
            ("M", "a", 3, 3, 2, 5.0, 2 / 3), ("M", "d", 1, 3, 1, 5.0, 1 / 3), ("M", "e", 1, 0, 0, 0.0, None), ("N", "a", 1, 0, 0, 0.0, None)]
        plan = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    finally:
        spark.conf.set(broadcasts, usual)
    by_order = re.findall(r"Exchange hashpartitioning\(global_entity_id#\d+, order_code#\d+", plan)
    assert len(by_order) == 2  # orders and refunds
