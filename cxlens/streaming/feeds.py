"""Continuous versions of selected reports.

Each ``*_feed`` turns a streaming DataFrame into the report's rows, reusing
the batch operators; each ``run_*`` reads the source tables of a warehouse
folder as streams, processes what has arrived into a sink under
``location``, and returns the report's current result as a batch
DataFrame.  ``location`` holds the sink and the checkpoint, so calling a
``run_*`` again resumes where the previous run stopped.

State is kept only where the report needs it: de-duplication keys for the
"each once" feeds and running counts for the aggregates.  Those states
grow with the distinct keys seen (exact de-duplication over an unbounded
history).  On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
large states spill to local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens import params
from cxlens.operators.delivery import leg_delays
from cxlens.operators.risk import red_flag_claims
from cxlens.operators.support import customer_contacts
from cxlens.plans.ratings import RATING_COLUMNS, commented_ratings
from cxlens.plans.support import contact_latency
from cxlens.sources import Tables
from cxlens.sources.schemas import SCHEMAS
from cxlens.streaming.sinks import read_append, read_stream, read_upserts, run_append, run_upsert

LEG_ALERT_KEYS = ("global_entity_id", "platform_order_code", "leg_index")
LATENCY_KEYS = ("vertical", "contact_reason_l3", "time_frame")
HOURLY_KEYS = ("global_entity_id", "hour_start", "contact_reason_l3")


def _sink(location: str) -> str:
    return f"{location.rstrip('/')}/output"


def _checkpoint(location: str) -> str:
    return f"{location.rstrip('/')}/checkpoint"


# Feeds ---------------------------------------------------------------------

def rating_comments_feed(order_ratings: DataFrame, entity: str = params.HOME) -> DataFrame:
    """Active commented ratings of a market, each distinct row once across batches."""
    return (commented_ratings(order_ratings, entity)
            .select(*RATING_COLUMNS).dropDuplicates(list(RATING_COLUMNS)))


def red_flag_claims_feed(claim_intents: DataFrame, entity: str = params.HOME) -> DataFrame:
    """Red-flagged post-delivery claims of a market, each distinct row once."""
    return red_flag_claims(claim_intents, entity, None)


def late_leg_alerts_feed(logistics_orders: DataFrame, minutes: float = 40) -> DataFrame:
    """One alert per leg more than ``minutes`` past the promise, even if its order re-arrives."""
    late = leg_delays(logistics_orders).where(F.col("delay_in_min") > F.lit(float(minutes)))
    return (late.select(*LEG_ALERT_KEYS, "created_date", "delay_in_min")
            .dropDuplicates(list(LEG_ALERT_KEYS)))


def late_contact_alerts_feed(logistics_orders: DataFrame, contacts: DataFrame, minutes: float = 40, hours: int = 24,
                             delay: str = "7 days") -> DataFrame:
    """Customer contacts within ``hours`` of an order that came more than ``minutes`` late, whichever arrives first.

    Each pair comes once.  Rows may arrive up to ``delay`` after newer ones.
    Orders and contacts too old to find a partner leave the state, so it holds
    about ``delay`` and ``hours`` of rows, however long the stream runs.
    """
    seconds = F.col("timings.actual_delivery_time") - F.col("timings.promised_delivery_time")
    late = (logistics_orders.select(F.col("entity.id").alias("global_entity_id"), F.col("platform_order_code").alias("order_code"),
                                    F.col("created_at").alias("order_created_at"), seconds.alias("seconds_late"))
            .where(F.col("seconds_late") > F.lit(60 * minutes)).withWatermark("order_created_at", delay).dropDuplicates())
    asked = (customer_contacts(contacts).where(F.col("order_id").isNotNull())
             .select("contact_id", F.col("global_entity_id").alias("market"), "order_id", F.col("creation_timestamp").alias("contacted_at"), "contact_reason_l3")
             .withWatermark("contacted_at", delay).dropDuplicates(["contact_id", "contacted_at"]))
    soon = F.col("contacted_at").between(F.col("order_created_at"), F.col("order_created_at") + F.expr(f"interval {hours} hours"))
    return (late.join(asked, (F.col("global_entity_id") == F.col("market")) & (F.col("order_code") == F.col("order_id")) & soon)
            .select("global_entity_id", "order_code", "order_created_at", "seconds_late", "contact_id", "contacted_at", "contact_reason_l3"))


def contact_latency_feed(contacts: DataFrame, order_facts: DataFrame,
                         entity: str = params.HOME) -> DataFrame:
    """Running delivery-to-contact histogram of a market's customer contacts.

    The contact stream is joined to ``order_facts`` as a static table, pruned
    to the two columns the join needs.  Repeated contact rows count again.
    """
    pairs = contact_latency(order_facts, customer_contacts(contacts, entity))
    return pairs.groupBy(*LATENCY_KEYS).agg(F.count("*").alias("count"))


def hourly_contact_counts_feed(contacts: DataFrame) -> DataFrame:
    """Distinct contacts per market, UTC hour of creation and reason.

    Rows are windowed by event time (``creation_timestamp``); hour windows
    are aligned to the epoch, hence to UTC hours.  Copies of a contact are
    dropped by ``contact_id`` before counting.  Nothing
    is dropped as late, so the state keeps every contact id.
    """
    rows = contacts.select("contact_id", "global_entity_id", "creation_timestamp", "contact_reason_l3")
    rows = rows.dropDuplicates(["contact_id"])
    hourly = F.window("creation_timestamp", "1 hour")
    return (rows.groupBy("global_entity_id", hourly.alias("_w"), "contact_reason_l3")
            .agg(F.count("*").alias("contacts"))
            .select("global_entity_id", F.col("_w.start").alias("hour_start"), "contact_reason_l3",
                    "contacts"))


# Runs ----------------------------------------------------------------------

def run_rating_comments(spark: SparkSession, root: str, location: str,
                        entity: str = params.HOME, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, root, "order_ratings", SCHEMAS["order_ratings"], max_files_per_trigger)
    feed = rating_comments_feed(stream, entity)
    run_append(feed, _sink(location), _checkpoint(location))
    return read_append(spark, _sink(location), feed.schema)


def run_red_flag_claims(spark: SparkSession, root: str, location: str,
                        entity: str = params.HOME, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, root, "claim_intents", SCHEMAS["claim_intents"], max_files_per_trigger)
    feed = red_flag_claims_feed(stream, entity)
    run_append(feed, _sink(location), _checkpoint(location))
    return read_append(spark, _sink(location), feed.schema)


def run_late_leg_alerts(spark: SparkSession, root: str, location: str, minutes: float = 40,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, root, "logistics_orders", SCHEMAS["logistics_orders"],
                         max_files_per_trigger)
    feed = late_leg_alerts_feed(stream, minutes)
    run_append(feed, _sink(location), _checkpoint(location))
    return read_append(spark, _sink(location), feed.schema)


def run_late_contact_alerts(spark: SparkSession, root: str, location: str, minutes: float = 40, hours: int = 24,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    orders, contacts = (read_stream(spark, root, name, SCHEMAS[name], max_files_per_trigger) for name in ("logistics_orders", "contacts"))
    feed = late_contact_alerts_feed(orders, contacts, minutes, hours)
    run_append(feed, _sink(location), _checkpoint(location))
    return read_append(spark, _sink(location), feed.schema)


def run_contact_latency(spark: SparkSession, root: str, location: str, entity: str = params.HOME,
                        max_files_per_trigger: int | None = None,
                        order_facts: DataFrame | None = None) -> DataFrame:
    """Contacts of ``root`` as a stream against ``order_facts`` (default: that of ``root``)."""
    stream = read_stream(spark, root, "contacts", SCHEMAS["contacts"], max_files_per_trigger)
    orders = order_facts if order_facts is not None else Tables(spark, root)["order_facts"]
    feed = contact_latency_feed(stream, orders, entity)
    run_upsert(feed, _sink(location), _checkpoint(location))
    return read_upserts(spark, _sink(location), feed.schema, LATENCY_KEYS)


def run_hourly_contact_counts(spark: SparkSession, root: str, location: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, root, "contacts", SCHEMAS["contacts"], max_files_per_trigger)
    feed = hourly_contact_counts_feed(stream)
    run_upsert(feed, _sink(location), _checkpoint(location))
    return read_upserts(spark, _sink(location), feed.schema, HOURLY_KEYS)
