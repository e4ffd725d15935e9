"""Linked-account groups equal a brute-force union-find over the same links."""

import random

from pyspark.sql import Row

from cxlens.operators import linking
from cxlens.operators.linking import link_components, linked_account_groups


def union_find_groups(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ent, node, key in edges:
        parent.setdefault((ent, "n", node), (ent, "n", node))
        if key is None:
            continue
        parent.setdefault((ent, "k", key), (ent, "k", key))
        a, b = find((ent, "n", node)), find((ent, "k", key))
        if a != b:
            parent[a] = b
    members = {}
    for x in parent:
        if x[1] == "n":
            members.setdefault(find(x), set()).add(x[2])
    out = {}
    for x in parent:
        if x[1] == "n":
            group = members[find(x)]
            out[(x[0], x[2])] = (min(group), len(group))
    return out


def test_chains_close_transitively(spark):
    # Nodes with several keys make long chains: a-b share k1, b-c share k2, ...
    rng = random.Random(3)
    edges = []
    for ent in ("E1", "E2"):
        for i in range(60):
            node = f"c{i:03d}"
            for _ in range(rng.randint(0, 2)):
                edges.append((ent, node, f"k{rng.randint(0, 40)}"))
            edges.append((ent, node, None))
    chain = [("E3", f"n{i}", f"k{i}") for i in range(12)] + [("E3", f"n{i + 1}", f"k{i}") for i in range(12)]
    edges += chain
    df = spark.createDataFrame(edges, "global_entity_id string, customer_code string, phone_key string")
    got = {(r.global_entity_id, r.customer_code): r.group_id for r in link_components(df).collect()}
    want = union_find_groups(edges)
    linked = {k: v[0] for k, v in want.items() if any(e[0] == k[0] and e[1] == k[1] and e[2] for e in edges)}
    assert got == linked
    assert got[("E3", "n12")] == "n0"


def test_labels_are_passed_on_only_where_a_node_has_several_links(spark, monkeypatch):
    passed_on = []
    bridged = linking._bridged_labels
    monkeypatch.setattr(linking, "_bridged_labels", lambda bridges, *rest: passed_on.append(bridges.count()) or bridged(bridges, *rest))

    def groups(*edges):
        df = spark.createDataFrame(edges, "global_entity_id string, customer_code string, phone_key string")
        return sorted(map(tuple, link_components(df).collect()), key=str)

    single = [("E", "b", "k"), ("E", "a", "k"), ("E", "a", "k"), ("E", "c", "m"), ("E", "d", None), ("E", None, "k"), (None, "a", "k"), ("F", "b", "k")]
    assert groups(*single) == [("E", "a", "a"), ("E", "b", "a"), ("E", "c", "c"), ("F", "b", "b")]
    assert passed_on == []
    assert groups(*single, ("E", "z", "k"), ("E", "z", "m")) == [("E", "a", "a"), ("E", "b", "a"), ("E", "c", "a"), ("E", "z", "a"), ("F", "b", "b")]
    assert passed_on == [2]


def test_profiles_link_by_normalised_phone(spark):
    # Made-up phone numbers for the test.
    rows = [
        Row(global_entity_id="A", code="p3", mobile_country_code="+880", mobile_number="171-111 222"),
        Row(global_entity_id="A", code="p1", mobile_country_code="+880", mobile_number="171111222"),
        Row(global_entity_id="A", code="p2", mobile_country_code="+880", mobile_number="171 111-222"),
        Row(global_entity_id="A", code="p2", mobile_country_code="+880", mobile_number="171 111-222"),
        Row(global_entity_id="A", code="p4", mobile_country_code="+65", mobile_number="171111222"),
        Row(global_entity_id="A", code="p5", mobile_country_code="+880", mobile_number=None),
        Row(global_entity_id="A", code="p6", mobile_country_code=None, mobile_number="171111222"),
        Row(global_entity_id="B", code="p9", mobile_country_code="+880", mobile_number="171111222"),
    ]
    df = spark.createDataFrame(rows)
    got = {(r.global_entity_id, r.customer_code): (r.group_id, r.group_size)
           for r in linked_account_groups(df).collect()}
    assert got == {
        ("A", "p1"): ("p1", 3), ("A", "p2"): ("p1", 3), ("A", "p3"): ("p1", 3),
        ("A", "p4"): ("p4", 1), ("A", "p5"): ("p5", 1), ("A", "p6"): ("p6", 1),
        ("B", "p9"): ("p9", 1),
    }
