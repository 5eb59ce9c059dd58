"""Probability calibration: compare predicted and actual purchase rates by score bin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import LABEL
from tillsight.operators.frames import broadcast_if_small, with_count_below
from tillsight.operators.metrics import count_by_score, cumulative_score_counts
from tillsight.session import checkpoint_dataframe

QUANTILE_BINS = 100
UNIFORM_BINS = 5

# The relative rank error of an approximate bin edge is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def calibration_by_quantile(
    scored: DataFrame,
    group_cols: Sequence[str],
    num_bins: int = QUANTILE_BINS,
    mean_exprs: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute calibration in exact, right-closed quantile bins. Tied scores share a bin; empty bins are omitted.

    Edge k is the score at zero-based position ``floor((n - 1) * k / num_bins)``. It lies below a score
    exactly when that position is less than the number of lower scores, so bins can be assigned without
    an edge lookup. ``mean_exprs`` maps output column names to expressions of ``score`` to average per bin.
    """
    lower_count_sql = "(all_pairs - pairs_reached)"
    bin_no = F.expr(
        f"if({lower_count_sql} = 0, 1, ({num_bins} * {lower_count_sql} - 1) div (all_pairs - 1) + 1)"
    ).cast("int")
    pair_count = F.sum("pairs")
    return (
        cumulative_score_counts(count_by_score(scored, group_cols), group_cols)
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(
            pair_count.alias("pair_count"),
            F.sum("positives").alias("positive_count"),
            *(
                (F.sum(F.col("pairs") * value) / pair_count).alias(name)
                for name, value in (
                    mean_exprs or {"mean_score": F.col("score")}
                ).items()
            ),
            (F.sum("positives") / pair_count).alias("actual_rate"),
        )
    )


def calibration_by_approx_quantile(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = QUANTILE_BINS
) -> DataFrame:
    """Like ``calibration_by_quantile``, but with approximate edges to avoid sorting or shuffling scores.

    Every bin has a row, with its ``upper_edge``; the counts are exact for those edges. ``group_cols`` must
    name at least one column.
    """
    inner_edges = F.percentile_approx(
        "score", [k / num_bins for k in range(1, num_bins)], _SKETCH_ACCURACY
    )
    # The quantile sketch is non-deterministic, so checkpoint the edges before using them twice.
    edges = checkpoint_dataframe(
        scored.groupBy(*group_cols).agg(
            F.array_append(inner_edges, F.max("score")).alias("edges")
        )
    )
    non_empty_bins = _bin_at_edges(
        scored.join(broadcast_if_small(edges), list(group_cols)),
        group_cols,
        F.col("edges"),
        num_bins,
    )
    all_bins = edges.select(
        *group_cols, F.posexplode("edges").alias("index", "upper_edge")
    ).select(*group_cols, (F.col("index") + 1).alias("bin_no"), "upper_edge")
    return all_bins.join(non_empty_bins, [*group_cols, "bin_no"], "left").fillna(
        0, ["pair_count", "positive_count"]
    )


def calibration_by_uniform_bin(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = UNIFORM_BINS
) -> DataFrame:
    """Compute calibration in right-closed, equal-width bins; empty bins are omitted."""
    return _bin_at_edges(
        scored,
        group_cols,
        F.lit([k / num_bins for k in range(1, num_bins + 1)]),
        num_bins,
    )


def calibration_by_percent(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the pair count and purchase rate by score, with scores rounded down to a whole percent."""
    bin_stats = _summarise_bins(
        scored, group_cols, F.floor(F.col("score") * 100).cast("int")
    )
    return bin_stats.select(
        *group_cols, F.col("bin_no").alias("score_percent"), "pair_count", "actual_rate"
    )


def _bin_at_edges(
    scored: DataFrame, group_cols: Sequence[str], upper_edges: Column, num_bins: int
) -> DataFrame:
    """Assign each pair to the first bin whose upper edge is at least its score, then aggregate by bin."""
    binned = with_count_below(scored, "edges_below", upper_edges, num_bins, "score")
    return _summarise_bins(binned, group_cols, F.col("edges_below") + 1)


def _summarise_bins(
    scored: DataFrame, group_cols: Sequence[str], bin_no: Column
) -> DataFrame:
    return scored.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("pair_count"),
        F.count_if(LABEL).alias("positive_count"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col(LABEL).cast("int")).alias("actual_rate"),
    )
