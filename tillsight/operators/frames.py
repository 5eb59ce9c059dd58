"""General-purpose helpers for creating, unioning and joining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BROADCAST_ROWS = 10_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or timings, via Arrow so that it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading column named ``tag_col``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def merge_summaries(summaries: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine the columns of summaries that each have one row per ``by`` key.

    Unlike an equi-join, this allows an empty key list and treats null keys as equal.
    """
    unioned = union_all(summaries)
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def skew_aware_join(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate while allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by the join key and would not be reshuffled, leaving
    all rows of a hot key in one task. Rebalancing the small side restores the shuffle, and also gives
    Spark accurate size statistics, so that it is broadcast when it fits.
    """
    return df.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``other``."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Triggers a count, so materialise ``df`` first."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_array: Column,
    max_length: int,
    value_col: str,
) -> DataFrame:
    """Add the number of elements below ``value_col`` in an ascending array of up to ``max_length`` elements.

    The binary search is unrolled so that it uses codegen; higher-order array functions would be interpreted.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(max_length.bit_length())):
        is_below = F.get(sorted_array, F.col(output_col) + (2**power - 1)) < F.col(
            value_col
        )
        df = df.withColumn(
            output_col, F.col(output_col) + F.when(is_below, 2**power).otherwise(0)
        )
    return df
