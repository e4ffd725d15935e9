"""Rating-dashboard reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens import params
from cxlens.functions import exact_mean, week_start
from cxlens.functions.dates import days_back
from cxlens.sources import Tables

RATING_COLUMNS = (
    "order_date", "rating_date", "order_id", "vendor_code", "vendor_name", "chain_code",
    "chain_name", "business_type_apac", "expedition_type", "avg_rating", "restaurant_food_rating",
    "vendor_delivery_rating", "quality_rating", "service_rating", "rider_rating",
    "packaging_rating", "status_code", "rating_comments",
)


def has_comment(col: str = "rating_comments") -> Column:
    """A comment that is neither NULL nor empty; blank comments count."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def commented_ratings(order_ratings: DataFrame, entity: str) -> DataFrame:
    """Active ratings of a market that carry a comment (before de-duplication)."""
    return order_ratings.where((F.col("global_entity_id") == F.lit(entity)) & F.col("is_active")
                               & has_comment())


def recent_rating_comments(t: Tables, entity: str = params.HOME, as_of: dt.date = params.AS_OF,
                           days: int = 7) -> DataFrame:
    """Distinct recent active ratings in one market that carry a comment."""
    return (commented_ratings(t["order_ratings"], entity)
            .where(F.col("order_date") >= F.lit(days_back(as_of, days)))
            .select(*RATING_COLUMNS).distinct())


def vendor_rating_summary(t: Tables, entity: str = params.HOME) -> DataFrame:
    """Weekly rating counts and mean scores per vendor."""
    rows = (t["order_ratings"]
            .where((F.col("global_entity_id") == F.lit(entity)) & F.col("is_active"))
            .select(*RATING_COLUMNS).distinct())
    return (rows.groupBy("vendor_code", week_start("order_date").alias("week_start"))
            .agg(F.count("*").alias("ratings"),
                 F.count(F.when(has_comment(), True)).alias("commented"),
                 exact_mean("avg_rating").alias("mean_avg_rating"),
                 exact_mean("rider_rating").alias("mean_rider_rating")))
