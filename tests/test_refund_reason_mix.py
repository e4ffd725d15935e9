"""Refund reason mix: earliest contact's reason, orders without contacts, value shares."""

import datetime as dt

from cxlens.plans.refunds import refund_reason_mix
from cxlens.sources import Tables

EVENTS = ("order_code string, global_entity_id string, event_type string, created_date date, "
          "refund_value_local double")
CONTACTS = ("contact_id string, global_entity_id string, order_id string, stakeholder string, "
            "creation_timestamp timestamp, contact_reason_l3 string")


def test_orders_take_their_earliest_customer_contact_reason(spark):
    jan, feb = dt.date(2024, 1, 20), dt.date(2024, 2, 2)
    events = spark.createDataFrame([
        ("o1", "M1", "refund", jan, 6.0), ("o1", "M1", "refund", jan, 2.0),
        ("o2", "M1", "refund", jan, 2.0), ("o3", "M1", "refund", jan, 0.0),
        ("o4", "M1", "compensation", jan, 9.0), ("o1", "M1", "refund", feb, 1.0),
    ], EVENTS)
    t0, t1 = dt.datetime(2024, 1, 19, 8), dt.datetime(2024, 1, 19, 9)
    contacts = spark.createDataFrame([
        ("k2", "M1", "o1", "Customer", t1, "late"), ("k1", "M1", "o1", "customer", t0, "missing item"),
        ("k0", "M1", "o2", "Rider", t0, "address"), ("k3", "M1", "o2", "CUSTOMER ", t1, "late"),
        ("k4", "M2", "o3", "Customer", t0, "cold food"),
    ], CONTACTS)
    got = sorted((tuple(r)[1:] for r in refund_reason_mix(Tables.of(
        spark, refund_events=events, contacts=contacts)).collect()), key=lambda r: (r[0], str(r[1])))
    assert got == sorted([
        (dt.date(2024, 1, 1), "missing item", 1, 8.0, 0.8),
        (dt.date(2024, 1, 1), "late", 1, 2.0, 0.2),
        (dt.date(2024, 2, 1), "missing item", 1, 1.0, 1.0),
    ], key=lambda r: (r[0], str(r[1])))
