"""A Merkle manifest of a data set: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree.  Every node carries the interval of leaf ranks that it covers.
A node's parent is the one whose interval holds its own, so ancestors are found
by joins on the interval's start, bucketed by the width of a level.  What the
parent's interval holds beside the node's are its siblings, from whose digests
the root can be computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.session import checkpoint_root


def row_digest(*values: Column) -> Column:
    """SHA-256, in lowercase hex, of values with their lengths in bytes; a null counts as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's own to those below the root."""
    return F.sha2(_joined(F.transform(steps, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the siblings in its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Adds the interval of each leaf, from its rank to its rank, and the leaves of its tree.

    Leaves are sorted across the cluster.  A leaf's rank is its place in its
    partition plus the leaves of its tree in earlier ones, so no task holds a tree.
    """
    placed = (leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
              .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint())
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shares = (placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("start")).alias("shift"),
                      F.sum("n").over(tree).alias("leaves")))
    return (placed.join(shares, ["tree", "part"]).withColumn("first", F.col("at") + F.col("shift"))
            .withColumn("last", F.col("first")).drop("at", "part", "shift", "key"))


def _parents(nodes: DataFrame, width: int, fanout: int) -> DataFrame:
    """The nodes above ``nodes``, each with those that it covers; ``width`` is the most leaves of a parent."""
    within = F.struct("first", "last", "digest", *[c for c in ("own",) if c in nodes.columns])
    return (nodes.filter(F.col("leaves") > width // fanout)
            .groupBy("tree", "leaves", F.expr(f"first div {width}")).agg(F.sort_array(F.collect_list(within)).alias("below"))
            .select("tree", "leaves", F.get("below", F.lit(0))["first"].alias("first"), F.element_at("below", -1)["last"].alias("last"),
                    F.sha2(_joined(F.col("below.digest")), 256).alias("digest"), "below"))


def _step(first: Column, last: Column, below: Column) -> Column:
    """Digests of the nodes that a parent's interval holds before and after one of its nodes."""
    return F.struct(_joined(F.filter(below, lambda n: n["last"] < first)["digest"]).alias("before"),
                    _joined(F.filter(below, lambda n: n["first"] > last)["digest"]).alias("after"))


class _Forest:
    """Trees over leaves with the columns tree, key (which orders them), digest and, if any, own."""

    def __init__(self, leaves: DataFrame, fanout: int):
        self.fanout, self.leaves = fanout, _ranked(leaves).checkpoint()
        most = self.leaves.agg(F.max("leaves")).first()[0] or 0
        self.levels: list[tuple[int, DataFrame]] = []
        width, nodes = fanout, self.leaves
        while width < most * fanout and most > 1:
            nodes = _parents(nodes, width, fanout).checkpoint()
            self.levels.append((width, nodes))
            width *= fanout

    def roots(self) -> DataFrame:
        """tree and the digest of its root."""
        tops = self.leaves.filter("leaves = 1").select("tree", "digest")
        for width, nodes in self.levels:
            tops = tops.union(nodes.filter(F.col("leaves") <= width).select("tree", "digest"))
        return tops

    def proofs(self, above: DataFrame) -> DataFrame:
        """tree, digest, own and the steps from every leaf to the root; ``above``: steps from each tree's root on."""
        parents = None
        for width, nodes in reversed(self.levels):
            down = nodes.filter(F.col("leaves") <= width).join(above, "tree")
            if parents is not None:
                bucket = F.expr(f"first div {width * self.fanout}")
                upper = parents.select("tree", bucket.alias("bucket"), F.col("first").alias("from"), F.col("last").alias("to"),
                                       F.col("below").alias("beside"), F.col("steps").alias("rest"))
                inner = (nodes.filter(F.col("leaves") > width).withColumn("bucket", bucket).join(upper, ["tree", "bucket"])
                         .filter("from <= first and last <= to"))
                step = _step(F.col("first"), F.col("last"), F.col("beside"))
                down = down.select(*nodes.columns, "steps").unionByName(
                    inner.select(*nodes.columns, F.concat(F.array(step), "rest").alias("steps")))
            parents = down
        alone = self.leaves.filter("leaves = 1").join(above, "tree").select("tree", "digest", "own", "steps")
        if parents is None:
            return alone
        held = parents.select("tree", "below", "steps", F.explode("below").alias("leaf"))
        step = _step(F.col("leaf.first"), F.col("leaf.last"), F.col("below"))
        return alone.union(held.select("tree", "leaf.digest", "leaf.own", F.concat(F.array(step), "steps")))


NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def merkle_proofs(rows: DataFrame, group: str, key: str, digest: str, fanout: int = 8) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``steps``, the proof of each row.

    Within a group, rows are ordered by the column ``key``, then by ``digest``,
    a text that no row may lack.  Every ``fanout`` neighbours get a parent, whose
    digest is that of theirs joined, until one node is left; the last parent may
    have fewer, even one.  The groups' roots, ordered by the bytes of ``group``,
    are joined to one root likewise.  Nulls make a group, and a key, of their
    own, which come first.  Repeated rows are leaves of their own.  An empty
    table has no rows to prove.  ``rows`` should hold only what the result
    needs: their columns travel with the leaves.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    forest = _Forest(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                 F.struct(*[F.col(c) for c in rows.columns]).alias("own")), fanout)
    subroots = forest.roots().checkpoint()
    top = _Forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                  F.struct("tree").alias("own")), fanout)
    root = top.roots().first()
    above = (top.proofs(rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.expr(NO_STEPS).alias("steps")))
             .select("own.tree", "steps", F.col("digest").alias("subroot")).checkpoint())
    proofs = forest.proofs(above.select("tree", "steps"))
    columns = [F.col("own")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "steps")]
    return (proofs.join(above.select("tree", "subroot"), "tree")
            .select(*columns, "subroot", F.lit(root and root["digest"]).alias("root"), "steps"))
