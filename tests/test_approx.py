"""Approximate aggregates stay within their error bounds of exact answers."""

import math

import pytest

from cxlens import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_top_contact_reasons(spark, folder):
    con = duck(folder)
    exact = {}
    for ent, week, reason, n in con.execute("""
            SELECT global_entity_id, date_trunc('week', created_date)::DATE, contact_reason_l3, count(*)
            FROM contacts WHERE contact_reason_l3 IS NOT NULL GROUP BY ALL""").fetchall():
        exact.setdefault((ent, week), {})[reason] = n
    got = {}
    for r in jobs.approx_top_contact_reasons(spark, folder).collect():
        got.setdefault((r.global_entity_id, r.week_start), []).append(r)
    assert set(got) == set(exact)
    for key, rows in got.items():
        counts = exact[key]
        n = sum(counts.values())
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(counts))
        for r in rows:
            assert abs(r.contacts - counts[r.contact_reason_l3]) <= 0.01 * n
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        shown = {r.contact_reason_l3 for r in rows}
        for reason, c in counts.items():
            if c > tenth + 0.02 * n:
                assert reason in shown


def test_monthly_gross_orders(spark, folder):
    con = duck(folder)
    exact = dict(con.execute("""
        SELECT date_trunc('month', order_date)::DATE, count(DISTINCT order_code) FROM order_facts
        WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31' AND is_gross_order
        GROUP BY 1""").fetchall())
    got = {r.month_start: r.total_orders for r in jobs.approx_monthly_gross_orders(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_delay_percentiles(spark, folder):
    con = duck(folder)
    values = {}
    for ent, day, v in con.execute("""
            SELECT entity.id, created_date,
                   timings.actual_delivery_time / 60.0 - timings.promised_delivery_time / 60.0
            FROM logistics_orders""").fetchall():
        if v is not None:
            values.setdefault((ent, day), []).append(v)
    got = jobs.approx_delay_percentiles(spark, folder).collect()
    assert {(r.global_entity_id, r.created_date) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.global_entity_id, r.created_date)])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, "reported value is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_weekly_contacting_customers(spark, folder):
    con = duck(folder)
    exact = {(e, w): n for e, w, n in con.execute("""
        SELECT global_entity_id, date_trunc('week', created_date)::DATE, count(DISTINCT stakeholder_id)
        FROM contacts GROUP BY ALL""").fetchall()}
    got = {(r.global_entity_id, r.week_start): r.customers
           for r in jobs.approx_weekly_contacting_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
