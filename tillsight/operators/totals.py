"""Skew-aware running sums, group totals, ranks and quantiles.

A window function sends a whole group to one task. That is the cheapest plan for typical groups, but
does not scale when one customer or model accounts for a third of the table. ``with_window_totals``
therefore detects skewed groups from a bounded sample and range-partitions each into slices.
Each slice is summed independently, and the sums of the group's other slices are then added as
offsets. Non-skewed groups use a plain window. The result is exact either way: the sample only
determines the slice boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillsight.defaults import SEED
from tillsight.operators.frames import with_count_below
from tillsight.session import checkpoint_dataframe, get_shuffle_partitions

# Session config key: groups with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.tillsight.minSliceRows"

_MIN_SLICE_ROWS = 100_000
_MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# A task buffers its rows once per window scope that it sorts by, regardless of their shuffle size.
_TASK_ROWS = 400_000
_SLICE_COL = "_slice"
_SLICE_KEY_COL = "_slice_key"


@dataclass(frozen=True)
class WindowTotal:
    """A window sum of the non-null numeric expression ``value``, added to every row as column ``name``.

    The window is partitioned by the group and ``within`` columns. A running total ends at the
    current row, including ties; otherwise the sum covers the whole window partition.
    """

    name: str
    value: Column
    within: tuple[str, ...] = ()
    running: bool = False


@dataclass(frozen=True)
class _SliceBoundaries:
    """Split points for skewed groups, as a sorted array literal of ``size`` slice keys."""

    keys: Column
    size: int
    heavy_groups: list[int]


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))


def with_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    totals: Sequence[WindowTotal],
    *,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    gauge: DataFrame | None = None,
    attributes: DataFrame | None = None,
    combine_light: bool = True,
) -> DataFrame:
    """Add ``totals`` to ``df``, which is read more than once and must be deterministic.

    ``order_cols`` sorts each group ascending; negate a numeric column for descending order. Skewed groups
    are split in this order and tied rows must share a slice, so pass ``combine`` if there can be many ties:
    an aggregation that merges them and keeps the group and order columns. It adds no shuffle for
    non-skewed groups; with ``combine_light=False`` they skip it and keep their tied rows.

    ``gauge`` is a cheaper DataFrame with the same group and order columns, such as the input before a
    join, used instead of ``df`` to estimate group sizes.

    ``attributes`` has at most one row per group and is left-joined while rows are still partitioned by group.
    """
    key = _slice_key(group_cols, order_cols)
    gauge = df if gauge is None else gauge
    size = gauge.count()
    boundaries = _compute_slice_boundaries(gauge, key, size)
    combine_non_skewed = combine if combine_light else lambda df: df
    if boundaries is None:
        return _aggregate_group_totals(
            repartition_by_group(df, group_cols, size),
            group_cols,
            order_cols,
            totals,
            combine_non_skewed,
            attributes,
        )

    is_skewed = _group_hash(group_cols).isin(boundaries.heavy_groups)
    keyed_df = combine(df.filter(is_skewed)).withColumn(_SLICE_KEY_COL, key)
    sliced_df = checkpoint_dataframe(
        with_count_below(
            keyed_df, _SLICE_COL, boundaries.keys, boundaries.size, _SLICE_KEY_COL
        ).drop(_SLICE_KEY_COL)
    )
    skewed_df = _sum_over_slices(sliced_df, group_cols, order_cols, totals)
    if not group_cols:
        return skewed_df
    if attributes is not None:
        # Safe to broadcast: there are no more skewed groups than slice boundaries.
        skewed_df = skewed_df.join(
            F.broadcast(attributes.filter(is_skewed)), list(group_cols), "left"
        )
    non_skewed_df = repartition_by_group(df.filter(~is_skewed), group_cols, size)
    return _aggregate_group_totals(
        non_skewed_df, group_cols, order_cols, totals, combine_non_skewed, attributes
    ).unionByName(skewed_df)


def skewed_group_predicate(df: DataFrame, group_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching groups large enough to overload a task, or None if ``df`` has none."""
    boundaries = _compute_slice_boundaries(df, _slice_key(group_cols, []), df.count())
    return (
        None
        if boundaries is None
        else _group_hash(group_cols).isin(boundaries.heavy_groups)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    output_col: str,
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_cols`` must not produce ties."""
    return with_window_totals(
        df,
        group_cols,
        order_cols,
        [WindowTotal(output_col, F.lit(1), running=True)],
        gauge=gauge,
    )


def value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input for ``quantile``.

    ``weight`` is the number of rows with the value, ``rank_end`` the number with at most that
    value and ``group_weight`` the number in the group. Pass ``weight`` if ``df`` holds pre-aggregated counts.
    """
    weighted_df = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, value_col, (F.lit(1) if weight is None else weight).alias("weight")
    )
    return with_window_totals(
        weighted_df,
        group_cols,
        [F.col(value_col)],
        [
            WindowTotal("rank_end", F.col("weight"), running=True),
            WindowTotal("group_weight", F.col("weight")),
        ],
        combine=make_sum_combiner("weight"),
        gauge=gauge,
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate over ``value_ranks`` output that computes the exact quantile with linear interpolation."""
    position = (F.col("group_weight") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rank_end") > index, F.col(value_col).cast("double")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def make_sum_combiner(*measure_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that sums ``measure_cols``, grouping by all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        group_cols = [name for name in df.columns if name not in measure_cols]
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    return combine


def repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Repartition by group. Once every core has a full task, increase partition count rather than partition size."""
    if not group_cols:
        return df
    spark = df.sparkSession
    num_partitions = math.ceil(size / _TASK_ROWS)
    use_default_partitions = num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        df.repartition(*group_cols)
        if use_default_partitions
        else df.repartition(num_partitions, *group_cols)
    )


def _group_hash(group_cols: Sequence[str]) -> Column:
    """Hash a group key of any columns and types. Collisions are harmless: those groups are just sliced together."""
    return F.xxhash64(F.lit(SEED), *group_cols)


def _slice_key(group_cols: Sequence[str], order_cols: Sequence[Column]) -> Column:
    return F.struct(
        _group_hash(group_cols).alias("group"),
        *(col.alias(f"o{i}") for i, col in enumerate(order_cols)),
    )


def _compute_slice_boundaries(
    df: DataFrame, key: Column, row_count: int
) -> _SliceBoundaries | None:
    """Estimate evenly spaced boundaries per group. ``_MAX_SLICES`` bounds the sample size and boundary count."""
    spark = df.sparkSession
    num_slices = min(_MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    rows_per_slice = max(get_min_slice_rows(spark), math.ceil(row_count / num_slices))
    if row_count <= 2 * rows_per_slice:
        return None
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sampled_df = df.sample(step / rows_per_slice, SEED).select(key.alias("key"))
    boundary_rows = (
        sampled_df.withColumn(
            "nth", F.row_number().over(Window.partitionBy("key.group").orderBy("key"))
        )
        .filter(F.col("nth") % step == 0)
        .select("key.group", F.to_json("key").alias("json"))
        .collect()
    )
    if not boundary_rows:
        return None
    json_literal = F.lit("[" + ",".join(row.json for row in boundary_rows) + "]")
    keys = F.sort_array(
        F.from_json(json_literal, ArrayType(sampled_df.schema["key"].dataType))
    )
    return _SliceBoundaries(
        keys, len(boundary_rows), sorted({row.group for row in boundary_rows})
    )


def _group_totals_by_scope(
    totals: Sequence[WindowTotal],
) -> Mapping[tuple[str, ...], list[WindowTotal]]:
    totals_by_scope: dict[tuple[str, ...], list[WindowTotal]] = {}
    for total in totals:
        totals_by_scope.setdefault(total.within, []).append(total)
    return totals_by_scope


def _add_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    totals: Sequence[WindowTotal],
) -> DataFrame:
    for within, scope_totals in _group_totals_by_scope(totals).items():
        window = Window.partitionBy(*group_cols, *within)
        if any(total.running for total in scope_totals):
            window = window.orderBy(*order_cols)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = df.withColumns(
            {
                total.name: F.sum(total.value).over(
                    window if total.running else unbounded_window
                )
                for total in scope_totals
            }
        )
    return df


def _aggregate_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    totals: Sequence[WindowTotal],
    combine: Callable[[DataFrame], DataFrame],
    attributes: DataFrame | None,
) -> DataFrame:
    totals_df = _add_window_totals(combine(df), group_cols, order_cols, totals)
    return (
        totals_df
        if attributes is None
        else totals_df.join(attributes, list(group_cols), "left")
    )


def _sum_over_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    totals: Sequence[WindowTotal],
) -> DataFrame:
    running_totals = [total for total in totals if total.running]
    # With so few slices, round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = (
        df.repartitionById(get_shuffle_partitions(df.sparkSession), F.col(_SLICE_COL))
        if running_totals
        else df
    )
    result = _add_window_totals(
        partitioned_df, [_SLICE_COL, *group_cols], order_cols, running_totals
    )
    for within, scope_totals in _group_totals_by_scope(totals).items():
        offsets = _compute_slice_offsets(df, [*group_cols, *within], scope_totals)
        # Without a finer scope there is one row per slice (at most a few times _MAX_SLICES), so broadcasting is safe.
        offsets = offsets if within else F.broadcast(offsets)
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_carried_{key}"))
            for key in (*group_cols, *within, _SLICE_COL)
        ]
        total_exprs = {
            t.name: F.col(f"_carried_{t.name}") + (F.col(t.name) if t.running else 0)
            for t in scope_totals
        }
        result = (
            result.join(offsets, join_conditions, "left")
            .withColumns(total_exprs)
            .drop(*offsets.columns)
        )
    return result.drop(_SLICE_COL)


def _compute_slice_offsets(
    df: DataFrame, scope: Sequence[str], totals: Sequence[WindowTotal]
) -> DataFrame:
    """Compute offsets per scope and slice: the sum of preceding slices for running totals, otherwise of all slices."""
    slice_sums = df.groupBy(*scope, _SLICE_COL).agg(
        *(F.sum(total.value).alias(total.name) for total in totals)
    )
    running_window = Window.partitionBy(*scope).orderBy(_SLICE_COL)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_sums.withColumns(
        {
            t.name: (
                F.sum(t.name).over(running_window) - F.col(t.name)
                if t.running
                else F.sum(t.name).over(unbounded_window)
            )
            for t in totals
        }
    )
    return offsets.toDF(*(f"_carried_{name}" for name in offsets.columns))
