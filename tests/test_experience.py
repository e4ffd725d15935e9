"""Order experiences and reorders: edges of the periods, repeated rows, and a rerun of the stored table."""

import datetime as dt
import tempfile

from cxlens.plans.experience import order_experience, reorder_after_experience, store_order_experience
from cxlens.sources import Tables
from cxlens.sources.schemas import SCHEMAS

NOON = dt.datetime(2024, 1, 10, 12)


def tables(spark, orders, logistics=(), refunds=(), contacts=()):
    """Tables with the given columns; the others are NULL."""

    def frame(name, columns, rows):
        return spark.createDataFrame(list(rows), columns).unionByName(
            spark.createDataFrame([], SCHEMAS[name]), allowMissingColumns=True)

    return Tables.of(
        spark,
        platform_orders=frame("platform_orders", "id long, global_entity_id string, code string, customer_uuid string, "
                              "ordered_at_utc timestamp_ntz, ordered_at_date_local date, is_failed_order boolean", orders),
        logistics_orders=frame("logistics_orders", "platform_order_code string, entity struct<id:string>, "
                               "timings struct<actual_delivery_time:bigint, promised_delivery_time:bigint>", logistics),
        refund_events=frame("refund_events", "global_entity_id string, order_code string, refund_value_local double, "
                            "comp_value_local double", refunds),
        contacts=frame("contacts", "contact_id string, global_entity_id string, order_id string, stakeholder string, "
                       "creation_timestamp timestamp", contacts),
        csat_responses=spark.createDataFrame([], SCHEMAS["csat_responses"]),
        claim_intents=spark.createDataFrame([], SCHEMAS["claim_intents"]))


def order(number, customer, at, failed=None):
    return (number, "M", f"o{number}", customer, at, at.date(), failed)


def test_an_order_up_to_thirty_days_later_is_a_reorder(spark):
    days, tick = dt.timedelta(days=30), dt.timedelta(microseconds=1)
    orders = [order(1, "exact", NOON), order(2, "exact", NOON + days),
              order(3, "late", NOON), order(4, "late", NOON + days + tick),
              order(5, "twin", NOON), order(6, "twin", NOON), order(7, None, NOON), order(8, "soon", NOON, True),
              order(9, "soon", NOON + tick, True)]
    got = {r.is_failed: (r.orders, r.reordered) for r in reorder_after_experience(
        tables(spark, orders), as_of=dt.date(2024, 2, 20)).collect() if r.month_start == dt.date(2024, 1, 1)}
    assert got == {False: (4, 1), True: (2, 1)}


def test_exactly_forty_minutes_is_not_late(spark):
    orders = [order(1, "a", NOON), order(2, "b", NOON), order(3, "c", NOON)]
    logistics = [("o1", ("M",), (3000, 600)), ("o2", ("M",), (3001, 600)), ("o3", ("M",), None)]
    refunds = [("M", "o3", 0.0, 0.5), ("M", "o3", 0.0, 0.0), ("M", "o1", 0.0, 0.0), ("N", "o2", 5.0, 0.0)]
    got = {(r.is_late, r.is_paid_back, r.orders) for r in reorder_after_experience(tables(spark, orders, logistics, refunds)).collect()}
    assert got == {(False, False, 1), (True, False, 1), (False, True, 1)}


def test_side_tables_never_multiply_orders_and_a_rerun_replaces_the_table(spark):
    orders = [order(1, "a", NOON), order(2, "b", NOON + dt.timedelta(days=40))]
    contacts = [("k1", "M", "o1", "Customer", NOON)] * 2 + [("k2", "M", "o1", "customer", NOON)]
    refunds = [("M", "o1", 1.1, 0.0), ("M", "o1", 2.2, 0.3)]
    now = tables(spark, orders, [("o1", ("M",), (600, 660)), ("o1", ("M",), (600, 720))], refunds, contacts)
    first = sorted(order_experience(now).collect())
    assert [(r.id, r.minutes_late, r.customer_contacts, r.refund_value, r.comp_value, r.mean_csat, r.claims) for r in first] == [
        (1, -1.0, 1, 3.3, 0.3, None, 0), (2, None, 0, 0.0, 0.0, None, 0)]
    target = tempfile.mkdtemp(prefix="cxlens-experience-") + "/facts"
    assert sorted(store_order_experience(now, target).collect()) == first
    assert sorted(store_order_experience(now, target).collect()) == first
    left = store_order_experience(tables(spark, orders[:1]), target).collect()
    assert [(r.id, r.customer_contacts) for r in left] == [(1, 0)]
