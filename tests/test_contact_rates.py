"""Contact rates: band edges, stakeholder spellings and orders without contacts."""

import datetime as dt

from pyspark.sql import Row

from cxlens.plans.support import lateness_band, lateness_contact_rate, weekly_contact_rate
from cxlens.sources import Tables


def test_band_edges_belong_to_the_lower_band(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (0.0,), (0.5,), (10.0,), (10.01,), (20.0,),
                                (40.0,), (40.5,)], "m double")
    got = [r[0] for r in df.select(lateness_band("m")).collect()]
    assert got == ["unknown", "on time", "on time", "0-10", "0-10", "10-20", "10-20", "20-40",
                   "over 40"]


def _legs(rows):
    return [Row(platform_order_code=code, entity=Row(id=ent), created_date=dt.date(2024, 3, 4),
                order_status=status,
                timings=None if late is None else Row(actual_delivery_time=1800 + late * 60,
                                                      promised_delivery_time=1800))
            for code, ent, status, late in rows]


def test_lateness_contact_rate_counts_each_order_once(spark):
    legs = spark.createDataFrame(_legs([
        ("a", "M1", "completed", 0), ("b", "M1", "completed", 40), ("b", "M1", "completed", 40),
        ("c", "M1", "completed", 41), ("d", "M1", "cancelled", 41), ("e", "M1", "completed", None),
    ]), "platform_order_code string, entity struct<id string>, created_date date, order_status string, "
        "timings struct<actual_delivery_time bigint, promised_delivery_time bigint>")
    contacts = spark.createDataFrame([
        ("k1", "M1", "b", "CUSTOMER "), ("k2", "M1", "b", "customer"), ("k3", "M1", "c", "Customer Care"),
        ("k4", "M1", "d", "Customer"), ("k5", "M2", "a", "Customer"), ("k6", "M1", None, "Customer"),
    ], "contact_id string, global_entity_id string, order_id string, stakeholder string")
    t = Tables.of(spark, logistics_orders=legs, contacts=contacts)
    got = {r["lateness_band"]: (r["band_rank"], r["orders"], r["contacted_orders"], r["contact_rate"])
           for r in lateness_contact_rate(t).collect()}
    assert got == {"on time": (1, 1, 0, 0.0), "20-40": (4, 1, 1, 1.0), "over 40": (5, 1, 0, 0.0),
                   "unknown": (6, 1, 0, 0.0)}


def test_weekly_contact_rate_keeps_orders_without_contacts(spark):
    monday, sunday, next_monday = dt.date(2024, 3, 4), dt.date(2024, 3, 10), dt.date(2024, 3, 11)
    orders = spark.createDataFrame([
        ("o1", "M1", monday, "kitchens", True), ("o2", "M1", sunday, "restaurants", True),
        ("o3", "M1", next_monday, None, True), ("o4", "M1", monday, "dmart", False),
    ], "code string, global_entity_id string, ordered_at_date_local date, "
       "business_type_apac string, is_valid_order boolean")
    contacts = spark.createDataFrame([
        ("k1", "M1", "o1", "Customer"), ("k1", "M1", "o1", "Customer"), ("k2", "M1", "o1", "customer"),
        ("k3", "M1", "o4", "Customer"), ("k4", "M1", "o3", "Rider"),
    ], "contact_id string, global_entity_id string, order_id string, stakeholder string")
    t = Tables.of(spark, platform_orders=orders, contacts=contacts)
    got = sorted((r["week_start"], r["vertical_group"], r["valid_orders"], r["contacted_orders"],
                  r["contacts"], r["contact_rate"], r["contacts_per_order"]) for r in weekly_contact_rate(t).collect())
    assert got == [(monday, "restaurants", 2, 1, 2, 0.5, 1.0), (next_monday, None, 1, 0, 0, 0.0, 0.0)]
