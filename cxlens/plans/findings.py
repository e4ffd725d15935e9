"""Reports that search the data for patterns: claim rings, refunded combinations, telling words, better promises."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import flag, safe_ratio, wall_clock
from cxlens.session import checkpoint_root
from cxlens.sources import Tables


def core_levels(ties: DataFrame) -> DataFrame:
    """party, ties and core_level of every party in ``ties`` (columns party and other, each tie in both directions, once).

    The core level is the largest k for which a party belongs to a group whose
    members all have k ties or more within it.  Each party starts at its number
    of ties.  It then falls to the largest k that k of its partners still
    reach, until nobody falls any more.  Partners are counted by level before
    they meet, so a party with very many of them is no burden.
    """
    levels = ties.groupBy("party").agg(F.count("*").alias("ties")).withColumn("core_level", F.col("ties")).checkpoint()
    total = None
    while True:
        now = levels.agg(F.sum("core_level")).first()[0]
        if now == total:
            return levels
        total = now
        partners = levels.select(F.col("party").alias("other"), F.col("core_level").alias("level"))
        counted = ties.join(partners, "other").groupBy("party", "level").agg(F.count("*").alias("n"))
        reach = F.sum("n").over(Window.partitionBy("party").orderBy(F.desc("level")))
        fallen = (counted.withColumn("reach", F.least("level", reach))
                  .groupBy("party").agg(F.max("reach").alias("core_level")))
        levels = levels.drop("core_level").join(fallen, "party").checkpoint()


def claim_ring_core(t: Tables, entity: str = params.HOME) -> DataFrame:
    """Customers and vendors of one market with how deep each sits in a circle of mutual claims.

    A customer and a vendor are tied by any claim on an order between them.
    See core_levels for ``core_level``; high ones mark circles in which
    everyone claims with many others.
    """
    checkpoint_root(t.spark)
    party = lambda kind, code: F.struct(F.lit(kind).alias("party_type"), F.col(code).alias("party_code"))
    vendors = t["order_facts"].where(F.col("vendor_code").isNotNull()).select(F.col("order_code").alias("order_id"), "vendor_code").distinct()
    claims = (t["claim_intents"].where(F.col("global_entity_id") == entity).join(vendors, "order_id")
              .select("claim_id", party("customer", "customer_id").alias("customer"), party("vendor", "vendor_code").alias("vendor"))
              .checkpoint())
    sides = (claims.select("claim_id", F.col("customer").alias("party"), F.col("vendor").alias("other"))
             .union(claims.select("claim_id", "vendor", "customer")))
    counts = sides.groupBy("party").agg(F.count_distinct("claim_id").alias("claims"))
    return (core_levels(sides.select("party", "other").distinct().checkpoint()).join(counts, "party")
            .select("party.party_type", "party.party_code", "claims", "ties", "core_level"))


def refunded_item_sets(t: Tables, entity: str = params.HOME, min_share: float = 0.001, min_orders: int = 5) -> DataFrame:
    """Sets of two or more items that many refunded orders contain together, with their refund rate.

    A set counts if at least ``min_orders`` refunded orders, and ``min_share``
    of them, contain all of it.  To count the other orders with a set, only
    those with its rarest item are looked at.
    """
    checkpoint_root(t.spark)
    refunded = (t["refund_events"].where((F.col("global_entity_id") == entity) & (F.col("refund_value_local") > 0))
                .select("order_code", F.lit(True).alias("refunded")).distinct())
    orders = (t["order_items"].groupBy("order_code").agg(F.collect_set("sku").alias("items"))
              .join(refunded, "order_code", "left").select("items", flag(F.col("refunded")).alias("refunded")).checkpoint())
    n, n_refunded = orders.agg(F.count("*"), F.count_if("refunded")).first()
    needed = max(min_orders, math.ceil(Fraction(str(min_share)) * n_refunded))
    if needed > n_refunded:
        sets = t.spark.createDataFrame([], "items array<string>, refunded_orders long")
    else:  # half an order less, so that rounding can't raise the number needed
        found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n_refunded).fit(orders.where("refunded")).freqItemsets
        sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("refunded_orders"))
    sets = sets.checkpoint()
    holding = orders.select(F.col("items").alias("held"), F.explode("items").alias("sku"))
    frequency = holding.groupBy("sku").agg(F.count("*").alias("n"))
    rarest = (sets.select("*", F.explode("items").alias("sku")).join(frequency, "sku")
              .groupBy("items", "refunded_orders").agg(F.min(F.struct("n", "sku")).alias("rarest"))
              .select("items", "refunded_orders", F.col("rarest.sku").alias("sku")))
    rate = safe_ratio("refunded_orders", "orders")
    return (holding.join(rarest, "sku").where(F.size(F.array_except("items", "held")) == 0)
            .groupBy("items", "refunded_orders").agg(F.count("*").alias("orders"))
            .select(F.array_join("items", ", ").alias("skus"), F.size("items").cast("long").alias("set_size"), "refunded_orders", "orders",
                    rate.alias("refund_rate"), (rate / F.lit(n_refunded / n if n_refunded else None).cast("double")).alias("lift")))


def complaint_terms(t: Tables) -> DataFrame:
    """How much more often unhappy customers write each word than happy ones, per market.

    Survey and rating comments with a score of 2 or less are unhappy, those
    with 4 or more happy.  ``weight`` is the log odds ratio of a comment to
    contain the word; above 0, the word is typical of unhappy comments.
    """
    ratings = t["order_ratings"].where("is_active").distinct()
    comments = (t["csat_responses"].select("global_entity_id", F.col("csat_score").cast("double").alias("score"), F.col("customer_comments").alias("comment"))
                .union(ratings.select("global_entity_id", "avg_rating", "rating_comments"))
                .where((F.col("score") <= 2) | (F.col("score") >= 4)))
    words = F.array_distinct(F.regexp_extract_all(F.lower("comment"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)))
    written = comments.select("global_entity_id", (F.col("score") <= 2).alias("unhappy"), words.alias("words")).where(F.size("words") > 0)
    totals = written.groupBy("global_entity_id").agg(F.count_if("unhappy").alias("all_unhappy"), F.count_if(~F.col("unhappy")).alias("all_happy"))
    odds = lambda some, all_: F.log((F.col(some) + 0.5) / (F.col(all_) - F.col(some) + 0.5))
    return (written.select("global_entity_id", "unhappy", F.explode("words").alias("word")).groupBy("global_entity_id", "word")
            .agg(F.count_if("unhappy").alias("unhappy_comments"), F.count_if(~F.col("unhappy")).alias("happy_comments"))
            .join(totals, "global_entity_id")
            .select("global_entity_id", "word", "unhappy_comments", "happy_comments",
                    (odds("unhappy_comments", "all_unhappy") - odds("happy_comments", "all_happy")).alias("weight")))


def promise_adjustments(t: Tables, early: int = 15, late: int = 5) -> DataFrame:
    """Whole minutes by which to move the promises of each zone and local hour so that most orders come on time.

    On time means at most ``early`` minutes before and ``late`` after the
    promise.  Each order is on time for a range of shifts; where most ranges
    overlap lies the best shift.  Of equal ones, the smallest change is taken.
    """
    group = ["global_entity_id", "zone_id", "local_hour"]
    seconds = F.col("timings.actual_delivery_time") - F.col("timings.promised_delivery_time")
    timed = (t["logistics_orders"].where((F.col("order_status") == "completed") & seconds.isNotNull())
             .select(F.col("entity.id").alias("global_entity_id"), "zone_id",
                     F.hour(wall_clock(F.col("created_at"), F.col("timezone"))).cast("long").alias("local_hour"), seconds.alias("s")))
    on_time = F.col("s").between(-60 * early, 60 * late).cast("long")
    first, last = F.ceil((F.col("s") - 60 * late) / F.lit(60.0)), F.floor((F.col("s") + 60 * early) / F.lit(60.0))
    ends = F.array(F.struct(first.alias("shift"), F.lit(1).alias("change"), F.lit(1).alias("n"), on_time.alias("on_time")),
                   F.struct((last + 1).alias("shift"), F.lit(-1).alias("change"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("on_time")))
    steps = timed.select(*group, F.inline(ends)).groupBy(*group, "shift").agg(*[F.sum(c).alias(c) for c in ("change", "n", "on_time")])
    in_order = Window.partitionBy(*group).orderBy("shift")
    steps = steps.withColumn("reached", F.sum("change").over(in_order)).withColumn("end", F.lead("shift").over(in_order) - 1)
    nearest = F.greatest("shift", F.least("end", F.lit(0)))
    return (steps.withColumn("shift", nearest).groupBy(*group)
            .agg(F.sum("n").alias("orders"), F.sum("on_time").alias("on_time"),
                 F.max(F.struct("reached", (-F.abs("shift")).alias("closeness"), "shift")).alias("best"))
            .select(*group, "orders", safe_ratio("on_time", "orders").alias("on_time_rate"), F.col("best.shift").alias("shift_minutes"),
                    (F.col("best.reached") / F.col("orders")).alias("shifted_on_time_rate")))
