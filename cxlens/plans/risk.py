"""Fraud false-positive review sheet.

Customer features are computed only for the customers of the reviewed
claims: every fact table is semi-joined to that cohort before it is
aggregated, so the work follows the cohort, not the whole history.  One
row per reviewed (claim date, order, customer); customer features are
joined on the customer alone after they are reduced to one row per
customer, so a customer with several flagged orders does not multiply.

The week's red-flag claims and the claimants' profile rows are each
computed once and checkpointed to the shared checkpoint folder.  Every
later step reads those two small stored frames, so the claim and profile
tables are scanned once instead of once per feature, and a lost executor
does not re-run the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import flag, safe_ratio, week_start
from cxlens.functions.dates import days_back
from cxlens.operators.risk import (customer_contact_details, customer_risk_features,
                                   order_basket_values, red_flag_claims, red_flag_test)
from cxlens.plans.csat import order_csat_comments
from cxlens.session import checkpoint_root
from cxlens.sources import Tables


def flagged_customer_review(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                            days: int = 7, history_days: int = 180, lag_days: int = 3) -> DataFrame:
    """Recently red-flagged labelled customers with their order, refund, contact and link history."""
    start = days_back(as_of, days)
    history_start = days_back(as_of, history_days)
    checkpoint_root(t.spark)
    claims = (red_flag_claims(t["claim_intents"], entity, start)
              .select("created_date_localtime", "order_id", "customer_id").distinct()
              .checkpoint())
    claimants = claims.select(F.col("customer_id").alias("code")).distinct()
    profiles = (t["customer_profiles"].where(F.col("global_entity_id") == F.lit(entity))
                .join(claimants, "code", "left_semi")
                .select("global_entity_id", "code", "name", "mobile_country_code", "mobile_number",
                        "is_labelled", "snapshots")
                .checkpoint())
    labelled = (profiles.where(F.col("is_labelled")).select(F.col("code").alias("customer_id")).distinct())
    cohort = claims.join(labelled, "customer_id", "left_semi")
    customers = cohort.select(F.col("customer_id").alias("customer_code")).distinct()

    info = customer_contact_details(profiles, entity).join(customers, "customer_code", "left_semi")
    features = customer_risk_features(
        profiles.join(customers.withColumnRenamed("customer_code", "code"), "code", "left_semi"),
        t["order_facts"].join(customers, "customer_code", "left_semi"),
        t["refund_events"].join(customers, "customer_code", "left_semi"),
        t["contacts"].join(customers.withColumnRenamed("customer_code", "stakeholder_id"),
                           "stakeholder_id", "left_semi"),
        entity, history_start, days_back(as_of, lag_days))
    orders = cohort.select(F.col("order_id").alias("order_code")).distinct()
    basket = (order_basket_values(t["platform_orders"], entity, start)
              .join(orders, "order_code", "left_semi").select("order_code", "initial_gfv_local"))
    comments = order_csat_comments(t["csat_responses"].join(
        orders.withColumnRenamed("order_code", "pd_order_code"), "pd_order_code", "left_semi"), entity, start)

    rows = (cohort.withColumnRenamed("customer_id", "customer_code").withColumnRenamed("order_id", "order_code")
            .join(info, "customer_code")
            .join(features, "customer_code", "left")
            .join(basket, "order_code", "left")
            .join(comments, "order_code", "left"))
    return rows.select(
        F.col("created_date_localtime").alias("order_date"), "order_code", "customer_code",
        "customer_name", F.col("mobile_number").alias("customer_mobile_number"),
        F.col("orders").alias("last_6_months_orders"),
        F.col("darkstore_share").alias("last_6_months_darkstore_order_percentage"),
        F.col("avg_gmv").alias("last_6_months_avg_gmv"), "associated_customer_count",
        F.col("refund_rate").alias("last_6_months_refund_percentage"), "incident_rate",
        "initial_gfv_local", "csat_comments")


def red_filter_false_positives(t: Tables, reason: str = "Post-Delivery") -> DataFrame:
    """How often the red filter hits customers whom reviewers found genuine, per market and week.

    Counts the post-delivery claims of reviewed customers, each once.
    ``false_positive_rate`` is the flagged share of genuine customers' claims,
    ``false_alarm_share`` the genuine customers' share of flagged claims; each
    is NULL without such claims.
    """
    reviewed = (t["customer_profiles"].where(F.col("is_labelled") & F.col("is_genuine").isNotNull())
                .groupBy("global_entity_id", F.col("code").alias("customer_id"))
                .agg(F.bool_or("is_genuine").alias("is_genuine")))
    claims = (t["claim_intents"].where(F.col("contact_reason_l1") == F.lit(reason))
              .select("global_entity_id", "customer_id", week_start("created_date_localtime").alias("week_start"),
                      flag(red_flag_test()).alias("is_flagged")))
    return (claims.join(reviewed, ["global_entity_id", "customer_id"])
            .groupBy("global_entity_id", "week_start")
            .agg(F.count("*").alias("claims"), F.count_if("is_flagged").alias("flagged"),
                 F.count_if("is_genuine").alias("genuine"),
                 F.count_if(F.col("is_flagged") & F.col("is_genuine")).alias("false_positives"))
            .withColumn("false_positive_rate", safe_ratio("false_positives", "genuine"))
            .withColumn("false_alarm_share", safe_ratio("false_positives", "flagged")))
