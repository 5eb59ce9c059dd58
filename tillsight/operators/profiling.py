"""Column profiling: summary statistics and distributions for exploratory charts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import OTHER, UNKNOWN
from tillsight.functions.statistics import share_of_group_total, stddev_or_null
from tillsight.operators.frames import create_small_df, union_all
from tillsight.operators.totals import quantile, value_ranks, with_row_number
from tillsight.session import checkpoint_dataframe

TOP_CATEGORIES = 10

_MIN_DENSITY = 1e-100


def compute_summary_stats(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute ``aggregates`` in one pass and return them as rows of ``figure`` and ``figure_value``."""
    wide_df = df.agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )
    return wide_df.unpivot([], list(aggregates), "figure", "figure_value")


def share_where(condition: Column) -> Column:
    """Return an aggregate expression for the share of all rows where ``condition`` is true."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def value_counts(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Count rows per value of several low-cardinality attributes in one pass; nulls become 'Unknown'."""
    attribute_cols = [
        F.coalesce(expr.cast("string"), F.lit(UNKNOWN)).alias(name)
        for name, expr in attributes.items()
    ]
    return (
        df.select(*attribute_cols)
        .unpivot([], list(attributes), "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("row_share", share_of_group_total("row_count", "attribute"))
    )


def most_frequent_values(df: DataFrame, column: Column, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent non-null values with ``row_count`` and ``place``, breaking ties by value."""
    return _rank_top_values(_count_values(df, column), top_n)


def top_with_other(
    df: DataFrame, category: Column, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return counts and shares for the ``top_n`` categories, plus one 'Other' row for any remainder."""
    counts = _count_values(df, category)
    top_categories = _rank_top_values(counts, top_n).withColumn(
        "total", counts.agg(F.sum("row_count")).scalar()
    )
    other_count = F.col("total") - F.sum("row_count").over(Window.partitionBy())
    category_row = F.struct("place", F.col("value").alias("category"), "row_count")
    other_row = F.struct(
        F.lit(top_n + 1).alias("place"),
        F.lit(OTHER).alias("category"),
        F.col("rest").alias("row_count"),
    )
    needs_other_row = (F.col("place") == top_n) & (F.col("rest") > 0)
    return (
        top_categories.withColumn("rest", other_count)
        .select(
            F.inline(
                F.when(needs_other_row, F.array(category_row, other_row)).otherwise(
                    F.array(category_row)
                )
            ),
            "total",
        )
        .select(
            "place",
            "category",
            "row_count",
            (F.col("row_count") / F.col("total")).alias("row_share"),
        )
    )


def every_nth_by_frequency(
    df: DataFrame, columns: Mapping[str, str], step: int
) -> DataFrame:
    """Rank each column's values by ascending frequency, then by value, and keep ranks 1, ``step + 1`` and so on."""
    wide_df = df.select(
        *(F.col(column).alias(kind) for kind, column in columns.items())
    )
    long_df = wide_df.unpivot([], list(columns), "kind", "value")
    counts = long_df.groupBy("kind", "value").agg(F.count("*").alias("row_count"))
    ranked_df = with_row_number(
        checkpoint_dataframe(counts),
        ["kind"],
        [F.col("row_count"), F.col("value")],
        "place",
    )
    return ranked_df.filter((F.col("place") - 1) % step == 0).select(
        "kind", "place", "value", "row_count"
    )


def group_size_distribution(
    df: DataFrame, group_cols: Sequence[str], cap: int | None = None
) -> DataFrame:
    """Return the count and share of groups of each ``size``, clipping sizes at ``cap`` if given."""
    size = F.col("count") if cap is None else F.least("count", F.lit(cap)).cast("int")
    return (
        df.groupBy(*group_cols)
        .count()
        .groupBy(size.alias("size"))
        .agg(F.count("*").alias("group_count"))
        .withColumn("group_share", share_of_group_total("group_count"))
    )


def count_groups_by_min_size(
    df: DataFrame, group_col: str, min_sizes: Sequence[int]
) -> DataFrame:
    """For each ``min_size``, return the count and share of non-null groups with at least that many rows."""
    size_stats = [
        F.struct(
            F.lit(min_size).alias("min_size"),
            F.count_if(F.col("row_count") >= min_size).alias("group_count"),
            share_where(F.col("row_count") >= min_size).alias("group_share"),
        )
        for min_size in min_sizes
    ]
    return (
        _count_values(df, F.col(group_col))
        .agg(F.array(*size_stats).alias("rows"))
        .select(F.inline("rows"))
    )


def capped_distribution(df: DataFrame, columns: Sequence[str], cap: int) -> DataFrame:
    """Return the row count and share of each non-null value per column, clipping values at ``cap``."""
    return (
        _unpivot_non_null(df, columns)
        .groupBy("column_name", F.least("value", F.lit(cap)).alias("capped_value"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("row_share", share_of_group_total("row_count", "column_name"))
    )


def describe_tables(*dfs: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every column.

    Each DataFrame is scanned once to build a histogram, from which all statistics are derived.
    """
    numeric_dfs = [
        df.select(*(F.col(name).cast("double") for name in df.columns)) for df in dfs
    ]
    long_df = union_all(_unpivot_non_null(df, df.columns) for df in numeric_dfs)
    histogram = checkpoint_dataframe(long_df.groupBy("column_name", "value").count())
    value, weight = F.col("value"), F.col("weight")
    means = histogram.groupBy("column_name").agg(
        (F.sum(value * F.col("count")) / F.sum("count")).alias("mean")
    )
    variance = F.try_divide(
        F.sum(weight * (value - F.col("mean")) ** 2), F.sum(weight) - 1
    )
    summary = (
        value_ranks(histogram, ["column_name"], "value", F.col("count"))
        .join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(weight).alias("value_count"),
            F.max("mean").alias("mean_value"),
            F.when(F.count("*") > 1, F.sqrt(variance))
            .when(F.sum(weight) > 1, 0.0)
            .alias("sd_value"),
            F.min(value).alias("min_value"),
            *(
                quantile("value", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max(value).alias("max_value"),
        )
    )
    column_names = [(name,) for df in dfs for name in df.columns]
    columns_df = create_small_df(
        histogram.sparkSession, column_names, "column_name string"
    )
    return columns_df.join(summary, "column_name", "left").fillna({"value_count": 0})


def kernel_density(df: DataFrame, column: str, points: Sequence[int]) -> DataFrame:
    """Estimate the column's ``density`` at each ``point`` using a Gaussian kernel with Scott's bandwidth.

    Kernels are evaluated once per distinct value. The density is null if the column is constant.
    """
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    count, stddev = values.agg(F.count("*"), stddev_or_null("value")).first()
    if stddev is None:
        return create_small_df(
            df.sparkSession,
            [(point, None) for point in points],
            "point int, density double",
        )
    bandwidth = stddev * count**-0.2
    kernel = F.exp(-(((F.col("point") - F.col("value")) / bandwidth) ** 2) / 2)
    density = F.sum(F.col("count") * kernel) / (
        count * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        values.groupBy("value")
        .count()
        .withColumn("point", F.explode(F.lit(list(points))))
        .groupBy("point")
        .agg(F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def _unpivot_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def _count_values(df: DataFrame, column: Column) -> DataFrame:
    values = df.select(column.alias("value")).filter(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count("*").alias("row_count"))


def _rank_top_values(counts: DataFrame, top_n: int) -> DataFrame:
    order = [F.desc("row_count"), F.asc("value")]
    return (
        counts.orderBy(*order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )
