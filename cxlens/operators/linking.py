"""Linking customer profiles that share a phone number.

Profiles and phone keys form a bipartite graph; linked-account groups are
its connected components.  Each phone key takes the smallest code of its
profiles as label, and each profile takes the label of its key.  The smallest
code is a partially aggregated ``min``, so a phone key shared by a third of
all profiles (a placeholder number, say) is reduced on the map side.

Only nodes with several links can tie links together.  For these, and their
links alone, the smallest label is passed on until no label changes.  Each
round's labels are checkpointed to the shared checkpoint folder, which cuts
the growing lineage and lets a lost executor resume from the last round
instead of from the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.session import checkpoint_root

KEY = ("global_entity_id",)


def phone_key(country_code: str = "mobile_country_code", number: str = "mobile_number") -> Column:
    """Country code followed by the digits of the number; NULL if either is NULL."""
    return F.concat(F.col(country_code), F.regexp_replace(F.col(number), r"[^0-9]", ""))


def link_components(edges: DataFrame, node: str = "customer_code", link: str = "phone_key") -> DataFrame:
    """Connected components of a bipartite node-link graph, within each entity.

    ``edges`` holds (global_entity_id, node, link) rows.  Returns one row per
    (global_entity_id, node) that has an edge, with ``group_id`` = the
    smallest node of its component.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.select(*KEY, node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull())
    nodes = known.groupBy(*KEY, node).agg(F.min(link).alias(link), F.max(link).alias("last_link")).checkpoint()
    labels = nodes.groupBy(*KEY, link).agg(F.min(node).alias("group_id"))
    several = nodes.where(F.col(link) < F.col("last_link"))
    if not several.isEmpty():
        bridges = known.join(several, [*KEY, node], "left_semi").distinct().checkpoint()
        labels = labels.unionByName(_bridged_labels(bridges, labels, node, link)).groupBy(*KEY, link).agg(F.min("group_id").alias("group_id"))
    return nodes.join(labels, [*KEY, link]).select(*KEY, node, "group_id").checkpoint()


def _bridged_labels(bridges: DataFrame, labels: DataFrame, node: str, link: str) -> DataFrame:
    """Smallest label that reaches each link of ``bridges``, the edges of nodes with several links.

    The number of rounds is bounded by the diameter of the components that these edges form.
    """
    smallest = F.min("group_id").alias("group_id")
    labels = (bridges.join(labels, [*KEY, link], "left").groupBy(*KEY, link)
              .agg(F.min(F.least(node, "group_id")).alias("group_id")).checkpoint())
    while True:
        by_node = bridges.join(labels, [*KEY, link]).groupBy(*KEY, node).agg(smallest)
        new = bridges.join(by_node, [*KEY, node]).groupBy(*KEY, link).agg(smallest).checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), [*KEY, link])
                   .where(F.col("n.group_id") < F.col("o.group_id"))
                   .limit(1).count())
        labels = new
        if changed == 0:
            return labels


def linked_account_groups(customer_profiles: DataFrame) -> DataFrame:
    """Per (entity, profile code): the smallest code linked to it and the group size.

    Profiles without a phone number form a group of their own.
    """
    profiles = (customer_profiles
                .select(*KEY, F.col("code").alias("customer_code"), phone_key().alias("phone_key")))
    groups = link_components(profiles)
    nodes = profiles.select(*KEY, "customer_code").distinct()
    labelled = (nodes.join(groups, [*KEY, "customer_code"], "left")
                .select(*KEY, "customer_code",
                        F.coalesce(F.col("group_id"), F.col("customer_code")).alias("group_id")))
    sizes = labelled.groupBy(*KEY, "group_id").agg(F.count("*").alias("group_size"))
    return (labelled.join(sizes, [*KEY, "group_id"])
            .select(*KEY, "customer_code", "group_id", "group_size"))
