"""Pairwise Pearson correlations across many columns, using the rows where both columns are non-null.

MLlib's correlation matrix cannot skip nulls, and one SQL aggregate per column pair would require
thousands of expressions. Instead, each task computes partial aggregates for its partition with a
few matrix products, and Spark merges the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.statistics import stddev_or_null

_FEATURE_PAIR_COLS = ["feature_a", "feature_b"]
_PER_FEATURE_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = ", ".join(
    ["feature_a string", "feature_b string", "row_count bigint", "products double"]
    + [f"{stat}_{side} double" for side in "ab" for stat in _PER_FEATURE_STATS]
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each unordered pair of columns, including self-pairs.

    ``correlation`` is null where either column is constant over the pair's ``row_count`` rows.
    """
    feature_cols = sorted(columns)
    numeric_df = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in feature_cols)
    )
    # An all-null row affects no statistics, but ensures every pair is emitted even for empty input.
    padded_df = numeric_df.union(
        df.sparkSession.range(0, 1, 1, 1).selectExpr(
            *["double(NULL)"] * len(feature_cols)
        )
    )
    moments_df = padded_df.mapInArrow(_partition_moments(feature_cols), _MOMENTS_SCHEMA)

    count = F.col("row_count")
    pair_window = Window.partitionBy(*_FEATURE_PAIR_COLS)
    for side in "ab":
        mean = F.col(f"mean_{side}")
        overall_mean = F.try_divide(
            F.sum(count * mean).over(pair_window), F.sum(count).over(pair_window)
        )
        moments_df = moments_df.withColumn(f"drift_{side}", mean - overall_mean)

    def merge_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment) + count * F.col(f"drift_{left}") * F.col(f"drift_{right}")
        )

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = F.sqrt(
        merge_moment("squares_a", "a", "a") * merge_moment("squares_b", "b", "b")
    )
    pearson_r = F.try_divide(merge_moment("products", "a", "b"), denominator)
    correlation = F.col("correlation")
    return (
        moments_df.groupBy(*_FEATURE_PAIR_COLS)
        .agg(
            F.sum(count).alias("row_count"),
            F.when(has_variance, pearson_r).alias("correlation"),
        )
        .withColumn(
            "correlation",
            F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
                correlation
            ),
        )
    )


def correlations_with_target(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's correlation with ``target`` in a single aggregation."""
    numeric_df = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in (target, *columns))
    )
    long_df = numeric_df.unpivot(target, list(columns), "feature_name", "value")
    x = F.when(F.col(target).isNotNull(), F.col("value"))
    y = F.when(F.col("value").isNotNull(), F.col(target))
    correlation = F.try_divide(
        F.covar_samp(x, y), stddev_or_null(x) * stddev_or_null(y)
    )
    return long_df.groupBy("feature_name").agg(
        F.count(x).alias("row_count"), correlation.alias("correlation")
    )


def _partition_moments(feature_cols: list[str]):
    """Build a ``mapInArrow`` function that computes a partition's statistics for each column pair.

    These are the row count, means, centred sums of squares and cross products, and min/max values.
    """
    n_cols = len(feature_cols)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] aggregates column i over the rows where column j is also non-null.
        count, sums, sum_squares, cross_products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        # Shift each column by one of its observed values to keep the sums numerically stable.
        shift = np.full(n_cols, np.nan)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            shift = np.where(
                np.isnan(shift),
                values[np.arange(n_cols), not_null.argmax(axis=1)],
                shift,
            )
            shifted = np.where(not_null, values - shift[:, None], 0.0)
            mask = not_null.astype(float)
            count += mask @ mask.T
            sums += shifted @ mask.T
            sum_squares += shifted**2 @ mask.T
            cross_products += shifted @ shifted.T
            is_complete = not_null.all(axis=1)
            # Columns without nulls share one min/max pass; each column with nulls needs its own row subset.
            non_null_subsets = (
                ([j], values[:, not_null[j]]) for j in np.flatnonzero(~is_complete)
            )
            for paired_cols, subset in [(is_complete, values), *non_null_subsets]:
                mins[:, paired_cols] = np.fmin(
                    mins[:, paired_cols],
                    np.fmin.reduce(subset, axis=1, initial=np.inf)[:, None],
                )
                maxs[:, paired_cols] = np.fmax(
                    maxs[:, paired_cols],
                    np.fmax.reduce(subset, axis=1, initial=-np.inf)[:, None],
                )

        shifted_means = sums / np.maximum(count, 1)
        feature_stats = dict(
            zip(
                _PER_FEATURE_STATS,
                (
                    np.nan_to_num(shift)[:, None] + shifted_means,
                    sum_squares - sums * shifted_means,
                    mins,
                    maxs,
                ),
            )
        )
        a, b = np.triu_indices(n_cols)
        yield pa.record_batch(
            {
                "feature_a": [feature_cols[i] for i in a],
                "feature_b": [feature_cols[i] for i in b],
                "row_count": count[a, b].astype(np.int64),
                "products": (cross_products - sums * shifted_means.T)[a, b],
                **{f"{stat}_a": matrix[a, b] for stat, matrix in feature_stats.items()},
                **{f"{stat}_b": matrix[b, a] for stat, matrix in feature_stats.items()},
            }
        )

    return compute_moments
