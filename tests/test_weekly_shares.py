"""Hand-worked weeks of dark-store cancellations and unreachable customers' phones, and job options."""

import datetime as dt

from cxlens import jobs
from cxlens.plans.darkstore import darkstore_cancellation_rate
from cxlens.plans.support import unreachable_phone_origins
from cxlens.sources import Tables

MONDAY, SUNDAY = dt.date(2024, 3, 4), dt.date(2024, 3, 10)


def test_darkstore_cancellations_count_each_order_once(spark):
    customer, logistics = "64 - customer cancelled - vendor informed", "631 - Logistics Cancellation"
    orders = spark.createDataFrame([
        ("a", MONDAY, "v", "Darkstores", customer, True), ("a", MONDAY, "v", "Darkstores", customer, True),
        ("b", SUNDAY, "v", "darkstores", logistics, True), ("c", SUNDAY, "v", "darkstores", "612 - Delivered", True),
        ("d", SUNDAY, "v", "darkstores", "55 - declined", True), ("e", MONDAY, "v", "darkstores", customer, None),
        ("f", MONDAY, "v", "shops", customer, True), ("g", MONDAY, None, "darkstores", "612 - Delivered", True),
    ], "order_code string, order_date date, vendor_code string, vertical_type string, status_name string, is_gross_order boolean")
    got = {tuple(r) for r in darkstore_cancellation_rate(Tables.of(spark, order_facts=orders)).collect()}
    assert got == {("v", MONDAY, 4, 1, 1, 0.5), (None, MONDAY, 1, 0, 0, 0.0)}


def test_phone_origins_go_by_the_digits_of_the_country_code(spark):
    codes = {"c1": "+880", "c2": "880", "c3": "65", "c4": None, "c5": " + "}
    orders = spark.createDataFrame([(f"o{c}{k}", MONDAY, c, "631 - Logistics Cancellation", True) for c in codes for k in (1, 2)],
                                   "order_code string, order_date date, customer_code string, status_name string, is_gross_order boolean")
    contacts = spark.createDataFrame([(f"k{c}{k}", "M", f"o{c}{k}", MONDAY, "unreachable") for c in codes for k in (1, 2)],
                                     "contact_id string, global_entity_id string, order_id string, created_date date, contact_reason_l3 string")
    profiles = spark.createDataFrame([("M", c, code, None) for c, code in codes.items()],
                                     "global_entity_id string, code string, mobile_country_code string, mobile_number string")
    t = Tables.of(spark, order_facts=orders, contacts=contacts, customer_profiles=profiles)
    assert [tuple(r) for r in unreachable_phone_origins(t, "M", reasons=["unreachable"]).collect()] == [(MONDAY, 5, 2, 1, 2, 1 / 3)]


def test_jobs_take_another_market_and_day(spark, sf001):
    other = jobs.csat_by_claim_status(spark, sf001, entity="OTHER_SG")
    assert other.columns == jobs.csat_by_claim_status(spark, sf001).columns
    latest = lambda day: {r.rating_date for r in jobs.recent_rating_comments(spark, sf001, as_of=day).select("rating_date").collect()}
    assert latest(dt.date(2024, 3, 15)) != latest(dt.date(2024, 1, 15))
