"""Repeat contact rate: the 24-hour edge, copies of a contact and other stakeholders."""

import datetime as dt

from cxlens.plans.support import repeat_contact_rate
from cxlens.sources import Tables

CONTACTS = ("contact_id string, global_entity_id string, order_id string, stakeholder string, "
            "creation_timestamp timestamp")


def test_repeats_are_second_customer_contacts_within_a_day(spark):
    t0 = dt.datetime(2024, 3, 5, 10, 0)
    h = dt.timedelta(hours=1)
    contacts = spark.createDataFrame([
        ("a1", "M1", "o1", "Customer", t0), ("a2", "M1", "o1", "customer", t0 + 24 * h),   # repeat at the edge
        ("b1", "M1", "o2", "Customer", t0), ("b2", "M1", "o2", "Customer", t0 + 25 * h),   # too late
        ("c1", "M1", "o3", "Customer", t0), ("c1", "M1", "o3", "Customer", t0),            # a copy
        ("d1", "M1", "o4", "Customer", t0), ("d2", "M1", "o4", "Rider", t0 + h),           # not the customer
        ("e1", "M1", None, "Customer", t0),                                                # no order
    ], CONTACTS)
    got = [tuple(r) for r in repeat_contact_rate(Tables.of(spark, contacts=contacts)).collect()]
    assert got == [("M1", dt.date(2024, 3, 4), 4, 1, 0.25)]
