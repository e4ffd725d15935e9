"""Edges of the reports through time: equal moments, exact pauses, hours without change, hand-worked curves."""

import datetime as dt

import pytest

from cxlens.plans import timelines
from cxlens.sources import Tables
from cxlens.sources.schemas import SCHEMAS

NOON, TICK, HOUR, DAY = dt.datetime(2024, 1, 10, 12), dt.timedelta(microseconds=1), dt.timedelta(hours=1), dt.timedelta(days=1)
ORDERS = "id long, global_entity_id string, code string, customer_uuid string, ordered_at_utc timestamp_ntz, is_failed_order boolean"
CONTACTS = ("contact_id string, global_entity_id string, order_id string, stakeholder string, stakeholder_id string, "
            "creation_timestamp timestamp, contact_reason_l3 string")


def tables(spark, **given):
    """Tables of the given (columns, rows); other columns are NULL, other tables empty."""
    names = ("platform_orders", "logistics_orders", "contacts", "customer_profiles", "order_facts")
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in names}
    return Tables.of(spark, **empty | {name: spark.createDataFrame(rows, columns).unionByName(empty[name], allowMissingColumns=True)
                                       for name, (columns, rows) in given.items()})


def test_a_contact_gets_the_last_order_at_or_before_it(spark):
    orders = [(1, "M", "old", "u", NOON - 90 * DAY, None), (2, "M", "tie", "u", NOON, None), (3, "M", "twin", "u", NOON, None),
              (4, "M", "after", "u", NOON + TICK, None), (5, "N", "abroad", "u", NOON - HOUR, None)]
    asked = [("k1", None, "c", NOON), ("k2", None, "c", NOON - TICK), ("k3", None, "c", NOON - 91 * DAY), ("k4", "gone", "c", NOON),
             ("k5", None, None, NOON), ("k6", None, "stranger", NOON), ("k7", None, "c", NOON + 40 * DAY), ("k1", None, "c", NOON)]
    t = tables(spark, platform_orders=(ORDERS, orders),
               customer_profiles=("code string, global_entity_id string, uuid string", [("c", "M", "u"), ("c", "M", "u")]),
               contacts=(CONTACTS, [(k, "M", order, "Rider", who, at, None) for k, order, who, at in asked]))
    got = {r.contact_id: (r.order_code, r.source) for r in timelines.contact_order_attribution(t).collect()}
    assert got == {"k1": ("twin", "last order"), "k2": ("old", "last order"), "k3": (None, "none"), "k4": ("gone", "given"),
                   "k5": (None, "none"), "k6": (None, "none"), "k7": ("after", "last order")}
    hours = {r.contact_id: r.hours_since_order for r in timelines.contact_order_attribution(t).collect()}
    assert hours["k1"] == 0 and hours["k7"] == pytest.approx(960) and hours["k4"] is None


def test_odd_profiles_orders_and_contacts_keep_their_attribution(spark):
    """Two customers on one profile, a customer on two, repeated rows, and orders without id or code."""
    orders = [(1, "M", "u1 first", "u1", NOON - 2 * DAY, None), (2, "M", "u2 later", "u2", NOON - DAY, None), (None, "M", None, "u3", NOON, None),
              (4, "M", "no customer", None, NOON, None), (5, "M", "no time", "u1", None, None)]
    profiles = [("both", "M", "u1"), ("both", "M", "u2"), ("shares", "M", "u1"), ("shares", "M", "u1"), ("bare", "M", "u3"), ("blank", "M", None)]
    asked = [("k1", "M", None, "both", NOON), ("k2", "M", None, "shares", NOON), ("k3", "M", None, "bare", NOON), ("k4", "M", None, "blank", NOON),
             ("k5", "M", None, "both", None), ("k6", "M", "given", None, None), ("k7", "M", None, "both", NOON - 2 * DAY), ("k8", None, None, "both", NOON)]
    t = tables(spark, platform_orders=(ORDERS, orders), customer_profiles=("code string, global_entity_id string, uuid string", profiles),
               contacts=(CONTACTS, [(k, m, order, "Rider", who, at, None) for k, m, order, who, at in asked * 2]))
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in timelines.contact_order_attribution(t).collect())
    assert got == [("k1", NOON, "u2 later", "last order", 24), ("k2", NOON, "u1 first", "last order", 48), ("k3", NOON, None, "last order", 0),
                   ("k4", NOON, None, "none", None), ("k5", None, None, "none", None), ("k6", None, "given", "given", None),
                   ("k7", NOON - 2 * DAY, "u1 first", "last order", 0)]


def test_attribution_shuffles_orders_and_events_once(spark, sf0001):
    found = timelines.contact_order_attribution(Tables(spark, sf0001))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("platform_orders.parquet") == 1
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan.splitlines()) == 1


def test_touching_deliveries_do_not_overlap_and_quiet_hours_count(spark):
    leg = "rider_picked_up_at: timestamp, rider_dropped_off_at: timestamp"
    legs = [(NOON, NOON + HOUR / 2), (NOON + HOUR / 2, NOON + HOUR), (NOON + HOUR, NOON + 4 * HOUR), (NOON + 3.5 * HOUR, NOON + 3.75 * HOUR),
            (NOON, NOON), (NOON + HOUR, NOON), (None, NOON)]
    t = tables(spark, logistics_orders=(f"entity struct<id: string>, zone_id long, deliveries array<struct<{leg}>>",
                                        [(("M",), None, legs), (("M",), 7, legs[:1] * 2), (("M",), 8, None)]))
    got = {(r.zone_id, (r.hour_start - NOON) // HOUR): (r.peak_deliveries, r.mean_deliveries)
           for r in timelines.zone_concurrent_deliveries(t).collect()}
    assert got == {(None, 0): (1, 1.0), (None, 1): (1, 1.0), (None, 2): (1, 1.0), (None, 3): (2, 1.25), (7, 0): (2, 1.0)}


def test_a_pause_of_exactly_a_day_keeps_a_session_open(spark):
    times = {"exact": [NOON, NOON + DAY, NOON + 2 * DAY], "longer": [NOON, NOON + DAY + TICK], "twins": [NOON, NOON]}
    rows = [(f"{who}{k}", "M", f"o{k % 2}" if k else None, "Customer", who, at, f"r{k}" if k else None)
            for who, seen in times.items() for k, at in enumerate(seen)]
    t = tables(spark, contacts=(CONTACTS, rows + rows[:2] + [("x", "M", None, "Rider", "exact", NOON, "r")]))
    got = sorted((r.customer_code, r.session_start, r.session_end, r.contacts, r.orders, r.first_reason) for r in timelines.support_sessions(t).collect())
    assert got == [("exact", NOON, NOON + 2 * DAY, 3, 2, None), ("longer", NOON, NOON, 1, 0, None),
                   ("longer", NOON + DAY + TICK, NOON + DAY + TICK, 1, 1, "r1"), ("twins", NOON, NOON, 2, 1, None)]


def test_return_curve_matches_one_worked_by_hand(spark):
    """Waits of 1, 40 and 40 days end; those of 1, 10 and 50 days are unfinished."""
    end = dt.datetime(2024, 3, 15)
    orders = [("a", end - 51 * DAY), ("a", end - 50 * DAY), ("b", end - 50 * DAY), ("b", end - 10 * DAY),
              ("c", end - 41 * DAY - HOUR), ("c", end - DAY), ("a", end), (None, end - DAY)]
    t = tables(spark, platform_orders=(ORDERS, [(k, "M", f"o{k}", who, at, None) for k, (who, at) in enumerate(orders)]))
    got = [(r.experience, r.day, r.waiting, r.returned, pytest.approx(r.returned_share)) for r in timelines.time_to_next_order(t).orderBy("day").collect()]
    assert got == [("fine", 1, 6, 1, 1 / 6), ("fine", 40, 3, 2, 1 - 5 / 6 * 1 / 3)]


def test_a_planted_shift_is_found_and_steady_vendors_are_left_alone(spark):
    orders, timings = [], []
    for vendor, late in {"shifted": lambda day, k: day >= 20 or k == 0, "steady": lambda day, k: k == day % 4, "never": lambda day, k: False}.items():
        for day in range(40):
            for k in range(4):
                code = f"{vendor}-{day}-{k}"
                orders.append((code, vendor, NOON.date() + day * DAY))
                timings.append((code, ("HOME_BD",), (901 if late(day, k) else 900, 600)))
    t = tables(spark, order_facts=("order_code string, vendor_code string, order_date date", orders * 2),
               logistics_orders=("platform_order_code string, entity struct<id: string>, "
                                 "timings struct<actual_delivery_time: bigint, promised_delivery_time: bigint>", timings))
    got = {r.vendor_code: (r.orders, r.shift_date, r.rate_before, r.rate_after) for r in timelines.vendor_lateness_shifts(t).collect()}
    assert got == {"shifted": (160, NOON.date() + 20 * DAY, 0.25, 1.0), "steady": (160, None, None, None), "never": (160, None, None, None)}
