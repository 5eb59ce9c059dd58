"""Sessionisation: grouping each customer's views into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.times import seconds_since
from tillsight.operators.frames import skew_aware_join
from tillsight.operators.totals import skewed_group_predicate

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY_COLS = ["customer_id", "session_start"]


def aggregate_visits(
    views: DataFrame, products: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate views to one row per customer, product and time bucket (``slot``).

    The bucket width equals the gap, so all of a customer's views in a bucket belong to the same session.
    """
    time_bucket = F.floor(
        seconds_since(F.col("viewed_at")) / int(gap.total_seconds())
    ).cast("bigint")
    return (
        views.groupBy("customer_id", time_bucket.alias("slot"), "product_id")
        .agg(
            F.min("viewed_at").alias("first_at"),
            F.max("viewed_at").alias("last_at"),
            F.count("*").alias("views"),
        )
        .join(products.select("product_id", "product_type"), "product_id", "left")
    )


def sessionise(visits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its time range, view count, distinct product count and most viewed type.

    ``visits`` is read more than once and may hold several rows per product and time bucket, e.g. from
    separate batches. A non-skewed customer's visits are shuffled once, to one task. For skewed customers,
    session boundaries are computed on time buckets: only a few dozen a day, even with continuous activity.
    """
    is_skewed = skewed_group_predicate(visits, ["customer_id"])
    if is_skewed is None:
        return _summarise_sessions(_with_session_start(visits, gap))
    skewed_df = visits.filter(is_skewed)
    bucket_key = ["customer_id", "slot"]
    buckets = skewed_df.groupBy(*bucket_key).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    sessionised_df = skew_aware_join(
        skewed_df,
        _with_session_start(buckets, gap).select(*bucket_key, "session_start"),
        bucket_key,
    )
    return _summarise_sessions(
        _with_session_start(visits.filter(~is_skewed), gap)
    ).union(_summarise_sessions(sessionised_df))


def _with_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Start a session at each ``first_at`` to ``last_at`` interval, unless an earlier one ends within the gap."""
    window = Window.partitionBy("customer_id").orderBy("first_at")
    last_seen = F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_session_start = F.when(
        F.col("first_at") <= last_seen + F.lit(gap), None
    ).otherwise(F.col("first_at"))
    return intervals.withColumn("opening", new_session_start).withColumn(
        "session_start", F.max("opening").over(window)
    )


def _summarise_sessions(visits: DataFrame) -> DataFrame:
    type_stats = visits.groupBy(*SESSION_KEY_COLS, "product_type").agg(
        F.max("last_at").alias("last_at"),
        F.sum("views").alias("views"),
        F.count_distinct("product_id").alias("products"),
    )
    type_sort_key = F.when(
        F.col("product_type").isNotNull(), F.struct(-F.col("views"), "product_type")
    )
    return type_stats.groupBy(*SESSION_KEY_COLS).agg(
        F.max("last_at").alias("session_end"),
        F.sum("views").alias("view_count"),
        F.sum("products").alias("product_count"),
        F.min(type_sort_key)["product_type"].alias("top_type"),
    )
