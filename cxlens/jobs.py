"""Ready-to-run jobs: each reads a warehouse folder and runs one report.

Every job has the signature ``job(spark, root) -> DataFrame``: ``root`` is
a folder holding one ``<table>.parquet`` per table.  A report runs with the
defaults of ``cxlens.params``, and takes the keywords of its function in
``cxlens.plans`` to change them, such as ``as_of`` or ``entity``.  Most jobs
run when the caller acts on the returned DataFrame; the streams, the stored
tables, the account groups, the review sheet and the model run at once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cxlens import params
from cxlens.functions.dates import days_back, month_start_months_back, months_back
from cxlens.operators import delivery as delivery_ops
from cxlens.operators import linking
from cxlens.operators import orders as order_ops
from cxlens.operators import refunds as refund_ops
from cxlens.operators import risk as risk_ops
from cxlens.operators import support as support_ops
from cxlens.plans import approx, csat, darkstore, delivery, experience, findings, genuine, ratings, refund_audits, refunds, risk, support, timelines
from cxlens.session import state_folder
from cxlens.sources import Tables
from cxlens.streaming import feeds

H, AS_OF = params.HOME, params.AS_OF


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _state(spark: SparkSession, kind: str, name: str, root: str) -> str:
    """Folder under the shared checkpoint root for one job's stored state.

    Keyed by the source folder as well, so runs over different warehouses
    never share a checkpoint or a stored table.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return state_folder(spark, kind, f"{name}-{tag}")


# Orders and payments ------------------------------------------------------

def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.valid_orders(_t(spark, root)["order_facts"])


def payment_classes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return order_ops.payment_classes(t["order_facts"], t["platform_orders"], H)


def customer_first_orders(spark: SparkSession, root: str) -> DataFrame:
    return delivery.customer_first_orders(_t(spark, root)["platform_orders"])


def first_order_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    po = t["platform_orders"].select("global_entity_id", "code", "customer_uuid", "ordered_at_utc")
    return (delivery.first_order_flags(po, t["customer_profiles"])
            .select("global_entity_id", "code", "ordered_at_utc", "is_new_customers"))


# Delivery -----------------------------------------------------------------

def leg_delays(spark: SparkSession, root: str) -> DataFrame:
    return delivery_ops.leg_delays(_t(spark, root)["logistics_orders"])


def order_timings(spark: SparkSession, root: str) -> DataFrame:
    return delivery_ops.order_timings(_t(spark, root)["logistics_orders"])


def stacked_orders(spark: SparkSession, root: str) -> DataFrame:
    return delivery_ops.stacked_orders(_t(spark, root)["logistics_orders"], [H, params.SISTER],
                                       month_start_months_back(AS_OF, 6))


def local_order_times(spark: SparkSession, root: str) -> DataFrame:
    return delivery_ops.local_order_times(_t(spark, root)["logistics_orders"])


def distance_classes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return delivery_ops.distance_classes(t["logistics_orders"], t["markets"])


def seamless_delivery(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.seamless_delivery(_t(spark, root), **options)


def seamless_rate_daily(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.seamless_rate_daily(_t(spark, root), **options)


def first_order_seamless_gap(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.first_order_seamless_gap(_t(spark, root), **options)


def seamless_delivery_refresh(spark: SparkSession, root: str, **options) -> DataFrame:
    """Refreshes the stored fact table in the shared checkpoint folder and returns it."""
    target = _state(spark, "tables", "seamless_delivery", root)
    return delivery.refresh_seamless_delivery(_t(spark, root), target, **options)


def zone_hour_delay_profile(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.zone_hour_delay_profile(_t(spark, root), **options)


def cancellations_near_pickup(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.cancellations_near_pickup(_t(spark, root), **options)


def late_retail_csat(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.late_retail_csat(_t(spark, root), **options)


def late_retail_incidents(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.late_retail_incidents(_t(spark, root), **options)


def campaign_delay_refunds(spark: SparkSession, root: str, **options) -> DataFrame:
    return delivery.campaign_delay_refunds(_t(spark, root), **options)


def order_experience_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the stored table of order experiences in the shared checkpoint folder and returns it."""
    return experience.store_order_experience(_t(spark, root), _state(spark, "tables", "order_experience", root))


def reorder_after_experience(spark: SparkSession, root: str, **options) -> DataFrame:
    return experience.reorder_after_experience(_t(spark, root), **options)


# Customers, vendors and zones through time ---------------------------------

def contact_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    return timelines.contact_order_attribution(_t(spark, root))


def zone_concurrent_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return timelines.zone_concurrent_deliveries(_t(spark, root))


def support_sessions(spark: SparkSession, root: str, **options) -> DataFrame:
    return timelines.support_sessions(_t(spark, root), **options)


def time_to_next_order(spark: SparkSession, root: str, **options) -> DataFrame:
    return timelines.time_to_next_order(_t(spark, root), **options)


def vendor_lateness_shifts(spark: SparkSession, root: str, **options) -> DataFrame:
    return timelines.vendor_lateness_shifts(_t(spark, root), **options)


# Patterns -------------------------------------------------------------------

def claim_ring_core(spark: SparkSession, root: str, **options) -> DataFrame:
    return findings.claim_ring_core(_t(spark, root), **options)


def refunded_item_sets(spark: SparkSession, root: str, **options) -> DataFrame:
    return findings.refunded_item_sets(_t(spark, root), **options)


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    return findings.complaint_terms(_t(spark, root))


def promise_adjustments(spark: SparkSession, root: str, **options) -> DataFrame:
    return findings.promise_adjustments(_t(spark, root), **options)


def customer_count_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Stores the daily sketches, then answers from what is stored."""
    return approx.customer_counts(approx.store_customer_sketches(_t(spark, root), _state(spark, "tables", "customer_sketches", root)))


# Support ------------------------------------------------------------------

def support_touched_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return support_ops.support_touched_orders(t["contacts"], t["platform_orders"], H,
                                              month_start_months_back(AS_OF, 6))


def basket_edited_orders(spark: SparkSession, root: str) -> DataFrame:
    return support_ops.basket_edited_orders(_t(spark, root)["platform_orders"], H,
                                            month_start_months_back(AS_OF, 6))


def chat_evidence(spark: SparkSession, root: str) -> DataFrame:
    return support_ops.chat_evidence(_t(spark, root)["chats"], H, days_back(AS_OF, 14))


def contact_latency_histogram(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.contact_latency_histogram(_t(spark, root), **options)


def unreachable_phone_origins(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.unreachable_phone_origins(_t(spark, root), **options)


def unreachable_customer_phones(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.unreachable_customer_phones(_t(spark, root), **options)


def contact_reason_counts_daily(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.contact_reason_counts_daily(_t(spark, root), **options)


# Ratings and surveys ------------------------------------------------------

def weekly_contact_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.weekly_contact_rate(_t(spark, root), **options)


def lateness_contact_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.lateness_contact_rate(_t(spark, root), **options)


def repeat_contact_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return support.repeat_contact_rate(_t(spark, root), **options)


def recent_rating_comments(spark: SparkSession, root: str, **options) -> DataFrame:
    return ratings.recent_rating_comments(_t(spark, root), **options)


def vendor_rating_summary(spark: SparkSession, root: str, **options) -> DataFrame:
    return ratings.vendor_rating_summary(_t(spark, root), **options)


def csat_by_claim_status(spark: SparkSession, root: str, **options) -> DataFrame:
    return csat.csat_by_claim_status(_t(spark, root), **options)


def csat_claim_status_comparison(spark: SparkSession, root: str, **options) -> DataFrame:
    return csat.csat_claim_status_comparison(_t(spark, root), **options)


def vendor_lateness_csat(spark: SparkSession, root: str, **options) -> DataFrame:
    return csat.vendor_lateness_csat(_t(spark, root), **options)


def order_csat_comments(spark: SparkSession, root: str) -> DataFrame:
    return csat.order_csat_comments(_t(spark, root)["csat_responses"], H, days_back(AS_OF, 7))


# Refunds ------------------------------------------------------------------

def refund_band_orders(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_band_orders(_t(spark, root), **options)


def undelivered_online_refunds(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.undelivered_online_refunds(_t(spark, root), **options)


def weekly_undelivered_refund_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.weekly_undelivered_refund_rate(_t(spark, root), **options)


def refund_cost_per_order(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_cost_per_order(_t(spark, root), **options)


def refund_to_order_ratio(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_to_order_ratio(_t(spark, root), **options)


def refund_ratio_by_vertical_month(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_ratio_by_vertical_month(_t(spark, root), **options)


def monthly_gross_orders(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.monthly_gross_orders(_t(spark, root), **options)


def vendor_refund_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.vendor_refund_rate(_t(spark, root), **options)


def refund_reason_mix(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_reason_mix(_t(spark, root), **options)


def compensation_categories(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.compensation_categories(_t(spark, root), **options)


def compensation_category_summary(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.compensation_category_summary(_t(spark, root), **options)


def refund_shares(spark: SparkSession, root: str, **options) -> DataFrame:
    return refunds.refund_shares(_t(spark, root), **options)


def over_refunded_orders(spark: SparkSession, root: str, **options) -> DataFrame:
    return refund_audits.over_refunded_orders(_t(spark, root), **options)


def sku_refund_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return refund_audits.sku_refund_rate(_t(spark, root), **options)


def refund_complaint_audit(spark: SparkSession, root: str) -> DataFrame:
    return refund_audits.refund_complaint_audit(_t(spark, root))


def order_sku_lists(spark: SparkSession, root: str) -> DataFrame:
    return refund_ops.order_sku_lists(_t(spark, root)["order_items"], days_back(AS_OF, 20))


def darkstore_cancellation_rate(spark: SparkSession, root: str, **options) -> DataFrame:
    return darkstore.darkstore_cancellation_rate(_t(spark, root), **options)


def darkstore_order_dossier(spark: SparkSession, root: str, **options) -> DataFrame:
    return darkstore.darkstore_order_dossier(_t(spark, root), **options)


# Fraud review -------------------------------------------------------------

def red_flag_claims(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.red_flag_claims(_t(spark, root)["claim_intents"], H, days_back(AS_OF, 7))


def first_claim_status(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.first_claim_status(_t(spark, root)["claim_intents"], H, months_back(AS_OF, 6))


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.customer_order_history(_t(spark, root)["order_facts"], days_back(AS_OF, 180))


def customer_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.customer_linked_accounts(_t(spark, root)["customer_profiles"], H, days_back(AS_OF, 3))


def customer_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    start = days_back(AS_OF, 180)
    history = risk_ops.customer_order_history(t["order_facts"], start)
    return risk_ops.customer_refund_rate(t["refund_events"], history, H, start)


def customer_incident_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    start = days_back(AS_OF, 180)
    history = risk_ops.customer_order_history(t["order_facts"], start)
    return risk_ops.customer_incident_rate(t["contacts"], history, H, start)


def order_basket_values(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.order_basket_values(_t(spark, root)["platform_orders"], H, days_back(AS_OF, 7))


def customer_contact_details(spark: SparkSession, root: str) -> DataFrame:
    return risk_ops.customer_contact_details(_t(spark, root)["customer_profiles"], H)


def customer_risk_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk_ops.customer_risk_features(t["customer_profiles"], t["order_facts"], t["refund_events"],
                                           t["contacts"], H, days_back(AS_OF, 180), days_back(AS_OF, 3))


def flagged_customer_review(spark: SparkSession, root: str, **options) -> DataFrame:
    return risk.flagged_customer_review(_t(spark, root), **options)


def red_filter_false_positives(spark: SparkSession, root: str, **options) -> DataFrame:
    return risk.red_filter_false_positives(_t(spark, root), **options)


def linked_group_refunds(spark: SparkSession, root: str) -> DataFrame:
    return refund_audits.linked_group_refunds(_t(spark, root))


def linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return linking.linked_account_groups(_t(spark, root)["customer_profiles"])


def genuine_model_quality(spark: SparkSession, root: str, **options) -> DataFrame:
    return genuine.genuine_model_quality(_t(spark, root), **options)


def genuine_customer_model(spark: SparkSession, root: str, **options) -> DataFrame:
    return genuine.genuine_customer_model(_t(spark, root), **options)


# Approximate aggregates ---------------------------------------------------

def approx_top_contact_reasons(spark: SparkSession, root: str, **options) -> DataFrame:
    return approx.approx_top_contact_reasons(_t(spark, root), **options)


def approx_monthly_gross_orders(spark: SparkSession, root: str, **options) -> DataFrame:
    return approx.approx_monthly_gross_orders(_t(spark, root), **options)


def approx_delay_percentiles(spark: SparkSession, root: str, **options) -> DataFrame:
    return approx.approx_delay_percentiles(_t(spark, root), **options)


def approx_weekly_contacting_customers(spark: SparkSession, root: str, **options) -> DataFrame:
    return approx.approx_weekly_contacting_customers(_t(spark, root), **options)


# Streams ------------------------------------------------------------------
# Each job processes what has arrived since its last run (checkpointed in
# the shared folder) and returns the feed's current result.

def rating_comments_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_rating_comments(spark, root, _state(spark, "streams", "rating_comments", root))


def contact_latency_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_contact_latency(spark, root, _state(spark, "streams", "contact_latency", root))


def red_flag_claims_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_red_flag_claims(spark, root, _state(spark, "streams", "red_flag_claims", root))


def late_leg_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_late_leg_alerts(spark, root, _state(spark, "streams", "late_leg_alerts", root))


def late_contact_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_late_contact_alerts(spark, root, _state(spark, "streams", "late_contact_alerts", root))


def hourly_contact_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return feeds.run_hourly_contact_counts(spark, root,
                                           _state(spark, "streams", "hourly_contact_counts", root))
