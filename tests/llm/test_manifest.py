"""Merkle proofs against a tree built by hand, for groups of every kind of size."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cxlens.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest

SCHEMA = "id long, part string, note string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def grown(leaves: list[str]) -> tuple[str, list[str]]:
    """Root of the leaves, and for each leaf the digests of its siblings up to it."""
    nodes, proofs = [(leaf, [k]) for k, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for k in node[1]:
                    proofs[k] += "".join(other[0] for other in run if other is not node)
        nodes = [(sha("".join(n[0] for n in run)), [k for n in run for k in n[1]]) for run in runs]
    return nodes[0][0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    sizes = {None: 3, "": 1, "a": 1, "b": 8, "ü": 9, "z": 70, **{f"x{k}": 1 for k in range(9)}}
    found = [(k, part, f"{part} {k} é" if k % 5 else None, "taken") for part, n in sizes.items() for k in range(n)]
    return found + [(None, "a", "", None), (3, "z", "another text", None), (3, "z", "another text", None)]


def test_proofs_match_a_tree_built_by_hand(spark, rows):
    digest = row_digest(F.col("id"), F.col("note"))
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("leaf", digest)
    proofs = merkle_proofs(leaves, "part", "id", "leaf")
    got = proofs.select("id", "part", "leaf", "subroot", "root", proof_digest(F.col("steps")),
                        folded_root(F.col("leaf"), F.col("steps"))).collect()
    groups: dict = {}
    for id_, part, note, _ in rows:
        groups.setdefault(part, []).append((id_ is not None, id_ or 0, sha(value(id_) + value(note))))
    order = sorted(groups, key=lambda part: (part is not None, (part or "").encode()))
    trees = [grown([leaf for *_, leaf in sorted(groups[part])]) for part in order]
    root, above = grown([subroot for subroot, _ in trees])
    want = [(id_ if known else None, part, leaf, subroot, root, sha(proof + rest), root)
            for part, (subroot, proofs), rest in zip(order, trees, above)
            for (known, id_, leaf), proof in zip(sorted(groups[part]), proofs)]
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)


def test_a_changed_row_leads_to_another_root(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("id"), F.col("note")))
    proofs = merkle_proofs(leaves, "part", "id", "leaf")
    changed = folded_root(row_digest(F.col("id"), F.concat("note", F.lit(" "))), F.col("steps"))
    assert proofs.filter(F.col("note").isNotNull() & (changed == F.col("root"))).count() == 0


def test_an_empty_table_has_no_proofs_and_a_lone_row_is_the_root(spark):
    empty = spark.createDataFrame([], "id long, part string, leaf string")
    assert merkle_proofs(empty, "part", "id", "leaf").collect() == []
    alone = merkle_proofs(spark.createDataFrame([(1, None, "ab")], empty.schema), "part", "id", "leaf").first()
    assert (alone.subroot, alone.root, alone.steps) == ("ab", "ab", [])
