"""Pattern searches against plain versions, and daily sketches and late-contact alerts over several runs."""

import collections
import datetime as dt
import itertools
import random

import pytest

from cxlens.plans import approx, findings
from cxlens.sources import Tables
from cxlens.sources.schemas import SCHEMAS
from cxlens.streaming.feeds import late_contact_alerts_feed
from cxlens.streaming.sinks import read_append, read_stream, run_append
from tests.compare import duck, spark_rows


def peeled(ties):
    """Core levels by removing the party with the fewest ties again and again."""
    partners = collections.defaultdict(set)
    for a, b in ties:
        partners[a].add(b)
        partners[b].add(a)
    levels, k = {}, 0
    while partners:
        party = min(partners, key=lambda p: len(partners[p]))
        k = max(k, len(partners[party]))
        levels[party] = k
        for other in partners.pop(party):
            partners[other].discard(party)
    return levels


def test_core_levels_equal_peeling(spark):
    """A ring of 5 by 5, a vendor that everyone claims with, a chain, and a code on both sides."""
    ring = [(f"c{k}", f"v{j}") for k in range(5) for j in range(5)]
    ties = ring + [(f"c{k}", "hub") for k in range(60)] + [(f"c{k}", f"w{k // 2 + j}") for k in range(10, 20) for j in (0, 1)] + [("v1", "v1")]
    claims = [(f"k{n}", "M", f"o{n}", c) for n, (c, _) in enumerate(ties + ties[:3])] + [("k", "M", "lost", "c1"), ("j", "N", "o1", "c9")]
    orders = [(f"o{n}", v) for n, (_, v) in enumerate(ties + ties[:3])] * 2 + [("lost", None)]
    t = Tables.of(spark, claim_intents=spark.createDataFrame(claims, "claim_id string, global_entity_id string, order_id string, customer_id string"),
                  order_facts=spark.createDataFrame(orders, "order_code string, vendor_code string"))
    got = {(r.party_type, r.party_code): (r.claims, r.ties, r.core_level) for r in findings.claim_ring_core(t, "M").collect()}
    want = peeled([(("customer", c), ("vendor", v)) for c, v in ties])
    assert {p: level for p, (_, _, level) in got.items()} == want and want["customer", "c1"] == 5
    assert got["vendor", "hub"][:2] == (60, 60) and got["customer", "c0"][:2] == (9, 6)
    assert findings.claim_ring_core(t, "nowhere").count() == 0


def test_core_levels_of_the_claims(spark, sf001):
    ties = duck(sf001).execute(
        "SELECT DISTINCT customer_id, vendor_code FROM claim_intents JOIN order_facts ON order_id = order_code "
        "WHERE global_entity_id = 'HOME_BD' AND vendor_code IS NOT NULL").fetchall()
    got = {(r.party_type, r.party_code): r.core_level for r in findings.claim_ring_core(Tables(spark, sf001)).collect()}
    assert got == peeled([(("customer", c), ("vendor", v)) for c, v in ties])


@pytest.mark.parametrize("share", [0.001, 0.1])
def test_item_sets_equal_counting_all_subsets(spark, share):
    chosen = random.Random(1)
    baskets = {f"o{n}": chosen.choices("abcdefgh", [30, 20, 9, 5, 4, 3, 2, 1], k=chosen.randint(1, 7)) for n in range(120)}
    refunded = [o for o in baskets if chosen.random() < 0.5]
    items = [(o, sku) for o, skus in baskets.items() for sku in skus]
    events = [("M", o, 1.0) for o in refunded * 2] + [("M", "o0", 0.0), ("N", "o1", 5.0), ("M", "other", 5.0)]
    t = Tables.of(spark, order_items=spark.createDataFrame(items, "order_code string, sku string"),
                  refund_events=spark.createDataFrame(events, "global_entity_id string, order_code string, refund_value_local double"))
    count = lambda orders: collections.Counter(s for o in orders for n in range(2, 9) for s in itertools.combinations(sorted(set(baskets[o])), n))
    all_, paid = count(baskets), count(refunded)
    want = {", ".join(s): (len(s), n, all_[s]) for s, n in paid.items() if n >= max(5, share * len(refunded))}
    got = findings.refunded_item_sets(t, "M", min_share=share).collect()
    assert {r.skus: (r.set_size, r.refunded_orders, r.orders) for r in got} == want and len(got) == len(want) > 3
    assert all(r.lift == pytest.approx(r.refunded_orders / r.orders / (len(refunded) / 120)) for r in got)
    assert findings.refunded_item_sets(t, "nowhere").count() == 0


def test_sketches_count_customers_once_however_often_they_are_stored(spark, sf001, tmp_path):
    exact = dict(((m, d), counts) for m, d, *counts in duck(sf001).execute("""
        WITH o AS (SELECT DISTINCT global_entity_id AS m, ordered_at_date_local AS d, customer_uuid AS c FROM platform_orders WHERE customer_uuid IS NOT NULL)
        SELECT a.m, a.d, count(DISTINCT o.c) FILTER (o.d = a.d), count(DISTINCT o.c) FILTER (o.d > a.d - 7), count(DISTINCT o.c)
        FROM (SELECT DISTINCT m, d FROM o) a JOIN o ON o.m = a.m AND o.d BETWEEN a.d - 29 AND a.d GROUP BY ALL""").fetchall())
    first = spark_rows(approx.customer_counts(approx.store_customer_sketches(Tables(spark, sf001), f"{tmp_path}/days")))
    assert {r[:2] for r in first} == set(exact)
    assert all(abs(got - want) <= 0.05 * want for m, d, *counts in first for got, want in zip(counts, exact[m, d]))
    assert spark_rows(approx.customer_counts(approx.store_customer_sketches(Tables(spark, sf001), f"{tmp_path}/days"))) == first


def test_late_contacts_are_found_in_either_order_and_forgotten(spark, tmp_path):
    noon, hour = dt.datetime(2024, 1, 10, 12), dt.timedelta(hours=1)

    def arrive(name, columns, rows):
        empty = spark.createDataFrame([], SCHEMAS[name])
        empty.unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def orders(*rows):
        arrive("logistics_orders", "platform_order_code string, created_at timestamp, entity struct<id:string>, "
               "timings struct<actual_delivery_time:bigint, promised_delivery_time:bigint>", [(o, at, ("M",), (late, 0)) for o, at, late in rows])

    def contacts(*rows):
        arrive("contacts", "contact_id string, order_id string, creation_timestamp timestamp, global_entity_id string, stakeholder string",
               [(k, o, at, "M", "Customer") for k, o, at in rows])

    def run():
        feed = late_contact_alerts_feed(*(read_stream(spark, str(tmp_path), name, SCHEMAS[name]) for name in ("logistics_orders", "contacts")))
        query = run_append(feed, f"{tmp_path}/out", f"{tmp_path}/state")
        return sorted(r.contact_id for r in read_append(spark, f"{tmp_path}/out", feed.schema).collect()), query

    orders(("a", noon, 2401), ("b", noon, 2400), ("a", noon, 2401), ("c", noon, None))
    contacts(("early", "a", noon - hour), ("at once", "a", noon), ("last", "a", noon + 24 * hour), ("too late", "a", noon + 25 * hour),
             ("on time", "b", noon), ("waits", "d", noon + hour), ("unknown", "c", noon))
    assert run()[0] == ["at once", "last"]
    orders(("d", noon, 9000), ("a", noon, 2401))
    contacts(("last", "a", noon + 24 * hour), ("more", "a", noon + 2 * hour))
    assert run()[0] == ["at once", "last", "more", "waits"]
    orders(("z", noon + 1000 * hour, 9000))
    contacts(("new", "z", noon + 1001 * hour))
    found, query = run()
    assert found == ["at once", "last", "more", "new", "waits"]
    assert sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) <= 4
