"""Vendor lateness CSAT: class edges, responses without timings, repeated order rows."""

import datetime as dt

from pyspark.sql import Row

from cxlens.plans.csat import lateness_class, vendor_lateness_csat
from cxlens.sources import Tables

LEGS = ("platform_order_code string, entity struct<id string>, created_date date, "
        "timings struct<actual_delivery_time bigint, promised_delivery_time bigint>")


def test_class_edges(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.1,), (40.0,), (40.1,)], "m double")
    assert [r[0] for r in df.select(lateness_class("m")).collect()] == [
        None, "on time", "late", "late", "very late"]


def test_scores_per_vendor_month_and_class(spark):
    day = dt.date(2024, 3, 4)

    def leg(code, late, ent="HOME_BD"):
        timings = None if late is None else Row(actual_delivery_time=1800 + late * 60,
                                                promised_delivery_time=1800)
        return Row(platform_order_code=code, entity=Row(id=ent), created_date=day, timings=timings)

    legs = spark.createDataFrame([leg("o1", -5), leg("o2", 45), leg("o3", 10), leg("o4", None),
                                  leg("o5", 50, "SISTER_BD")], LEGS)
    facts = spark.createDataFrame([
        ("o1", day, "v1", "Shop"), ("o1", day, "v1", "Shop"), ("o2", day, "v1", "Shop"),
        ("o3", day, "v1", "Shop"), ("o4", day, "v1", "Shop"), ("o5", day, "v1", "Shop"),
    ], "order_code string, order_date date, vendor_code string, vendor_name string")
    surveys = spark.createDataFrame([
        ("t1", "HOME_BD", "o1", 5), ("t2", "HOME_BD", "o1", 4), ("t3", "HOME_BD", "o2", 1),
        ("t4", "HOME_BD", "o3", None), ("t5", "HOME_BD", "o4", 2), ("t6", "HOME_BD", "o5", 1),
    ], "ticket_id string, global_entity_id string, pd_order_code string, csat_score bigint")
    t = Tables.of(spark, logistics_orders=legs, order_facts=facts, csat_responses=surveys)
    got = [tuple(r) for r in vendor_lateness_csat(t).collect()]
    assert got == [("v1", "Shop", dt.date(2024, 3, 1), 2, 4.5, 0, None, 1, 1.0, 3.5)]
