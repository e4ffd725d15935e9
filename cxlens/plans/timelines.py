"""Reports that follow customers, vendors and zones through time.

Each first sums up short blocks of time, then carries totals from block to block.
So no task has to hold all rows of a customer, vendor or zone, however busy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import safe_ratio, utc_wall_clock
from cxlens.operators.support import customer_contacts
from cxlens.plans.experience import ORDER, minutes_late
from cxlens.sources import Tables

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
BEFORE = (Window.unboundedPreceding, -1)


def _micros(wall_clock: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock)


def _block(at: str, length: int) -> Column:
    """Start of the block of ``length`` that a time lies in."""
    return F.col(at) - F.pmod(F.col(at), F.lit(length))


def contact_order_attribution(t: Tables) -> DataFrame:
    """Every support contact with its order; one that names none gets the customer's last order before it.

    ``source`` tells whether the order was given, is the last order, or is
    unknown (none).  The last order may be long ago, as hours_since_order tells.
    Contacts and orders meet by customer and day; each day's last order is
    carried to the later days with contacts.  Orders after a customer's last
    such contact are left out before they are dealt out by day.  A repeated
    profile only repeats orders, which leaves the last one the same.
    """
    whose = F.when(F.col("order_id").isNull(), F.col("stakeholder_id")).alias("customer_code")
    arrived = t["contacts"].select("contact_id", "global_entity_id", "creation_timestamp", "order_id", whose)
    # Not dropDuplicates: Spark plans each use of it anew, and then nothing built on it can share a shuffle.
    contacts = arrived.groupBy("contact_id").agg(*[F.first(name).alias(name) for name in arrived.columns[1:]])
    open_ = F.col("order_id").isNull() & F.col("customer_code").isNotNull() & F.col("creation_timestamp").isNotNull()
    asked_at = _micros(utc_wall_clock(F.col("creation_timestamp")))
    customer = ["global_entity_id", "customer_code"]
    asking = contacts.where(open_).select(*customer, asked_at.alias("at"), F.struct("contact_id", "creation_timestamp").alias("contact"))
    profiles = (t["customer_profiles"].select("global_entity_id", F.col("code").alias("customer_code"), F.col("uuid").alias("customer_uuid"))
                .join(arrived.where(open_).groupBy(*customer).agg(F.max(asked_at).alias("last_asked")), customer))
    orders = (t["platform_orders"].where(F.col("ordered_at_utc").isNotNull())
              .select("global_entity_id", "customer_uuid", _micros(F.col("ordered_at_utc")).alias("at"), "id", "code")
              .join(profiles, ["global_entity_id", "customer_uuid"]).where(F.col("at") <= F.col("last_asked"))
              .select(*customer, "at", F.struct("id", "code").alias("order")))
    # The day's filter is what the join by day implies.  Stated here, it holds for both uses of the events, so they share one shuffle.
    events = (asking.unionByName(orders, allowMissingColumns=True).withColumn("day", _block("at", DAY))
              .where(F.col("day").isNotNull()).repartition(*customer, "day"))
    placed = F.when(F.col("order").isNotNull(), F.struct("at", "order"))
    before = Window.partitionBy(*customer).orderBy("day").rowsBetween(*BEFORE)
    days = (events.groupBy(*customer, "day").agg(F.max(placed).alias("placed"), F.count("contact").alias("asked"))
            .select(*customer, "day", "asked", F.max("placed").over(before).alias("carried")).where(F.col("asked") > 0).drop("asked"))
    today = Window.partitionBy(*customer, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("placed", F.max(placed).over(today)).where(F.col("contact.contact_id").isNotNull())
             .join(days, [*customer, "day"]).withColumn("placed", F.coalesce("placed", "carried")))
    source = lambda order, known: F.when(order.isNotNull(), F.lit(known)).otherwise(F.lit("none")).alias("source")
    named = contacts.where(~open_).select("contact_id", "global_entity_id", "creation_timestamp", F.col("order_id").alias("order_code"),
                                          source(F.col("order_id"), "given"), F.lit(None).cast("double").alias("hours_since_order"))
    return named.union(found.select("contact.contact_id", "global_entity_id", "contact.creation_timestamp", "placed.order.code", source(F.col("placed"), "last order"),
                                    (F.col("at") - F.col("placed.at")) / F.lit(float(HOUR))))


def zone_concurrent_deliveries(t: Tables) -> DataFrame:
    """Most deliveries under way at one moment, and their mean number, per delivery zone and UTC hour.

    Every leg counts from its pickup up to its drop-off, which is not included.
    Pickups and drop-offs change the number under way.  Changes are summed
    within each hour, and what is under way at its end is carried on, also
    through hours without any change.
    """
    zone = ["global_entity_id", "zone_id"]
    legs = (t["logistics_orders"].select(F.col("entity.id").alias("global_entity_id"), "zone_id", F.explode("deliveries").alias("leg"))
            .where(F.col("leg.rider_picked_up_at") < F.col("leg.rider_dropped_off_at")))
    ends = F.array(F.struct(F.unix_micros("leg.rider_picked_up_at").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.unix_micros("leg.rider_dropped_off_at").alias("at"), F.lit(-1).alias("change")))
    changes = (legs.select(*zone, F.inline(ends)).groupBy(*zone, "at").agg(F.sum("change").alias("change"))
               .withColumn("hour", _block("at", HOUR)))
    level = F.sum("change").over(Window.partitionBy(*zone, "hour").orderBy("at"))
    hours = (changes.withColumn("level", level).groupBy(*zone, "hour")
             .agg(F.max("level").alias("top"), F.sum("change").alias("net"), F.min("at").alias("first"),
                  F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("area")))
    in_order = Window.partitionBy(*zone).orderBy("hour")
    hours = (hours.withColumn("carried", F.coalesce(F.sum("net").over(in_order.rowsBetween(*BEFORE)), F.lit(0)))
             .withColumn("next", F.lead("hour").over(in_order)))
    at_start = F.when(F.col("first") > F.col("hour"), F.col("carried")).otherwise(0)
    busy = hours.select(*zone, "hour", F.greatest(at_start, F.col("carried") + F.col("top")).alias("peak"),
                        (F.col("carried") + F.col("area") / F.lit(float(HOUR))).alias("mean"))
    left = F.col("carried") + F.col("net")
    quiet = (hours.where((left > 0) & (F.col("next") > F.col("hour") + HOUR))
             .select(*zone, F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"),
                     left.alias("peak"), left.cast("double").alias("mean")))
    return busy.union(quiet).where("peak > 0").select(
        *zone, F.timestamp_micros("hour").alias("hour_start"), F.col("peak").alias("peak_deliveries"), F.col("mean").alias("mean_deliveries"))


def support_sessions(t: Tables, pause_hours: int = 24) -> DataFrame:
    """A customer's contacts, grouped into one session as long as no pause exceeds ``pause_hours``.

    Contacts in the same block of that length are always in one session, so only
    the pauses between blocks need a look.  Contacts without a time are left out.
    """
    pause = pause_hours * HOUR
    customer = ["global_entity_id", "customer_code"]
    contacts = (customer_contacts(t["contacts"]).where(F.col("stakeholder_id").isNotNull() & F.col("creation_timestamp").isNotNull())
                .select("global_entity_id", F.col("stakeholder_id").alias("customer_code"), "contact_id", "order_id", "contact_reason_l3",
                        F.unix_micros("creation_timestamp").alias("at")).dropDuplicates(["contact_id"]))
    parts = (contacts.groupBy(*customer, _block("at", pause).alias("block"), "order_id")
             .agg(F.count("*").alias("n"), F.max("at").alias("last"), F.min(F.struct("at", "contact_id", "contact_reason_l3")).alias("first")))
    in_order = Window.partitionBy(*customer).orderBy("block")
    blocks = parts.groupBy(*customer, "block").agg(F.min("first.at").alias("from"), F.max("last").alias("to"))
    waited = F.col("from") - F.lag("to").over(in_order)
    starts = (blocks.withColumn("start", F.when(F.coalesce(waited > pause, F.lit(True)), F.col("from")))
              .select(*customer, "block", F.max("start").over(in_order).alias("start")))
    return (parts.join(starts, [*customer, "block"]).groupBy(*customer, "start")
            .agg(F.max("last").alias("end"), F.sum("n").alias("contacts"), F.count_distinct("order_id").alias("orders"), F.min("first").alias("first"))
            .select(*customer, F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
                    "contacts", "orders", F.col("first.contact_reason_l3").alias("first_reason")))


def time_to_next_order(t: Tables, as_of: dt.date = params.AS_OF, minutes: float = 40) -> DataFrame:
    """Share of customers who ordered again, by days since a fine, late or failed order.

    A survival curve: those who had not returned by ``as_of`` count as waiting
    for as long as they were watched.  ``waiting`` waits lasted at least ``day``
    days, and ``returned`` of them ended on that day.  The next order may be in
    any market.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    orders = (t["platform_orders"].where(F.col("customer_uuid").isNotNull() & (F.col("ordered_at_utc") < end))
              .select("global_entity_id", F.col("code").alias("order_code"), "customer_uuid", "is_failed_order",
                      _micros(F.col("ordered_at_utc")).alias("at")).withColumn("block", _block("at", 30 * DAY)))
    firsts = (orders.groupBy("customer_uuid", "block").agg(F.min("at").alias("first"))
              .select("customer_uuid", "block", F.lead("first").over(Window.partitionBy("customer_uuid").orderBy("block")).alias("next_block")))
    later = Window.partitionBy("customer_uuid", "block").orderBy(-F.col("at")).rangeBetween(*BEFORE)
    late = minutes_late(t["logistics_orders"]).where(F.col("minutes_late") > F.lit(float(minutes))).select(*ORDER, F.lit(True).alias("late"))
    following = F.coalesce("next", "next_block")
    waits = (orders.withColumn("next", F.min("at").over(later)).join(firsts, ["customer_uuid", "block"]).join(late, ORDER, "left")
             .groupBy("global_entity_id", F.when(F.col("is_failed_order"), "failed").when(F.col("late"), "late").otherwise("fine").alias("experience"),
                      F.floor((F.coalesce(following, _micros(end)) - F.col("at")) / F.lit(DAY)).alias("day"))
             .agg(F.count("*").alias("n"), F.count(following).alias("returned")))
    group = Window.partitionBy("global_entity_id", "experience")
    curve = (waits.withColumn("waiting", F.sum("n").over(group.orderBy(F.desc("day"))))
             .withColumn("returned_share", 1 - F.product(1 - F.col("returned") / F.col("waiting")).over(group.orderBy("day"))))
    return curve.where("returned > 0").select("global_entity_id", "experience", "day", "waiting", "returned", "returned_share")


def vendor_lateness_shifts(t: Tables, entity: str = params.HOME, minutes: float = 5, least_strength: float = 1.358) -> DataFrame:
    """The day from which each vendor's orders were late clearly more or less often than before.

    Finds the split at which the late orders so far differ most from what the
    vendor's overall rate leads to expect.  ``least_strength`` is reached by chance
    in 5% of steady vendors; below it, the vendor has no shift.
    """
    timed = (minutes_late(t["logistics_orders"]).where((F.col("global_entity_id") == entity) & F.col("minutes_late").isNotNull())
             .select("order_code", (F.col("minutes_late") > F.lit(float(minutes))).alias("late")))
    days = (t["order_facts"].where(F.col("vendor_code").isNotNull()).select("order_code", "vendor_code", "order_date").distinct()
            .join(timed, "order_code").groupBy("vendor_code", "order_date").agg(F.count("*").alias("n"), F.count_if("late").alias("late")))
    vendor = Window.partitionBy("vendor_code")
    in_order = vendor.orderBy("order_date")
    splits = days.select("vendor_code", F.sum("n").over(vendor).alias("orders"), F.sum("late").over(vendor).alias("all_late"),
                         F.sum("n").over(in_order).alias("n"), F.sum("late").over(in_order).alias("late"),
                         F.lead("order_date").over(in_order).alias("next_date"))
    gap = F.abs(F.col("late") * F.col("orders") - F.col("n") * F.col("all_late"))  # times the vendor's orders, so that ties are exact
    best = F.max(F.when(F.col("next_date").isNotNull(), F.struct(gap.alias("gap"), (-F.unix_date("next_date")).alias("earliest"), "next_date", "n", "late")))
    found = splits.groupBy("vendor_code", "orders", "all_late").agg(best.alias("split"))
    spread = F.sqrt(F.col("orders") * F.col("all_late") * (F.col("orders") - F.col("all_late")).cast("double"))
    found = found.withColumn("strength", F.when(spread > 0, F.col("split.gap") / spread))
    shifted = lambda value: F.when(F.col("strength") > least_strength, value)
    return found.select("vendor_code", "orders", safe_ratio("all_late", "orders").alias("late_rate"), "strength",
                        shifted(F.col("split.next_date")).alias("shift_date"),
                        shifted(F.col("split.late") / F.col("split.n")).alias("rate_before"),
                        shifted(F.try_divide(F.col("all_late") - F.col("split.late"), F.col("orders") - F.col("split.n"))).alias("rate_after"))
