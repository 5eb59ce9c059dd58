"""Daily time series. Events are aggregated by day first, so window partitions hold at most one row per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.statistics import snap_to_zero, zscore
from tillsight.operators.profiling import TOP_CATEGORIES, most_frequent_values

_SATURDAY = 5


def daily_counts(
    events: DataFrame, time_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count events per series and ``day``, zero-filling missing days between each series' first and last day."""
    counts = (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(*group_cols, F.col(time_col).cast("date").alias("active_day"))
        .agg(F.count("*").alias("event_count"))
    )
    active_day = F.col("active_day")
    gap_end = F.coalesce(
        F.date_sub(
            F.lead(active_day).over(
                Window.partitionBy(*group_cols).orderBy(active_day)
            ),
            1,
        ),
        active_day,
    )
    return (
        counts.withColumn("gap_end", gap_end)
        .withColumn("day", F.explode(F.sequence(active_day, "gap_end")))
        .select(
            *group_cols,
            "day",
            F.when(F.col("day") == active_day, F.col("event_count"))
            .otherwise(0)
            .alias("event_count")
        )
    )


def with_weekend_split(daily_df: DataFrame) -> DataFrame:
    """Copy each count to ``workday_count`` or ``weekend_count``, leaving the other null."""
    is_weekend = F.weekday("day") >= _SATURDAY
    count = F.col("event_count")
    return daily_df.withColumns(
        {
            "workday_count": F.when(~is_weekend, count),
            "weekend_count": F.when(is_weekend, count),
        }
    )


def weekly_pattern(daily_df: DataFrame) -> DataFrame:
    """Compute each weekday's total count and mean z-score within Monday-to-Sunday weeks. Monday is 0."""
    week_window = Window.partitionBy(F.date_sub("day", F.weekday("day")))
    count = F.col("event_count")
    day_name = F.date_format(F.col("day").cast("timestamp_ntz"), "EEEE")
    return (
        daily_df.withColumn(
            "z",
            zscore(
                count,
                F.avg(count).over(week_window),
                F.stddev_samp(count).over(week_window),
            ),
        )
        .groupBy(F.weekday("day").alias("weekday_no"), day_name.alias("day_name"))
        .agg(
            F.sum(count).alias("event_count"), snap_to_zero(F.avg("z")).alias("mean_z")
        )
    )


def daily_top_categories(
    events: DataFrame, time_col: str, category: Column, top_k: int = TOP_CATEGORIES
) -> DataFrame:
    """Count daily events for the most frequent categories, zero-filled over the events' full date range."""
    dated_events = events.select(
        F.col(time_col).cast("date").alias("day"), category.alias("value")
    )
    date_range = dated_events.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    grid = (
        most_frequent_values(dated_events, F.col("value"), top_k)
        .withColumn("days", date_range)
        .withColumn("day", F.explode("days"))
    )
    counts = dated_events.groupBy("day", "value").agg(F.count("*").alias("event_count"))
    return (
        grid.drop("days")
        .join(counts, ["day", "value"], "left")
        .fillna({"event_count": 0})
        .select("day", F.col("value").alias("category"), "place", "event_count")
    )


def compute_lifetimes(
    events: DataFrame, time_col: str, series_col: str, percent: int
) -> DataFrame:
    """Compute each series' first day, last day and the ``bulk_day`` by which ``percent`` of its events had occurred."""
    daily_df = events.groupBy(
        series_col, F.col(time_col).cast("date").alias("day")
    ).count()
    window = Window.partitionBy(series_col)
    threshold_reached = 100 * F.sum("count").over(
        window.orderBy("day")
    ) >= percent * F.sum("count").over(window)
    return (
        daily_df.withColumn("reached_on", F.when(threshold_reached, F.col("day")))
        .groupBy(series_col)
        .agg(
            F.sum("count").alias("event_count"),
            F.min("day").alias("first_day"),
            F.min("reached_on").alias("bulk_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("tail_days", F.datediff("last_day", "bulk_day"))
    )


def trailing_sum(days: int, group_cols: Sequence[str] = ()) -> Column:
    """Return a rolling sum of ``daily_counts`` output over the last ``days`` days, null until the window is full."""
    window = Window.partitionBy(*group_cols).orderBy("day").rowsBetween(1 - days, 0)
    return F.when(F.count("*").over(window) == days, F.sum("event_count").over(window))
