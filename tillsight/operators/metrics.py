"""Evaluation metrics for scored customer-product pairs.

``scored`` contains the pair key, a ``score`` and the ``purchased`` label. ``by`` lists the grouping
columns, such as the model or the fold; all groups are evaluated at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, SEED, THRESHOLD
from tillsight.functions.randomness import random_below
from tillsight.functions.statistics import ratio_or_zero
from tillsight.operators.frames import merge_summaries
from tillsight.operators.totals import (
    WindowTotal,
    make_sum_combiner,
    with_window_totals,
)
from tillsight.session import checkpoint_dataframe, run_concurrently

COUNT_COLS = ["pair_count", "positive_count"]
METRICS = [
    "mean_ap",
    "avg_precision",
    "precision_score",
    "recall_score",
    "f1_score",
    "accuracy",
    "threshold_auc",
]

_MIN_PROBABILITY = 1e-15


def count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``pairs`` and ``positives`` per group and distinct score in one pass, and checkpoint the result.

    The result can replace ``scored`` for any metric computed over whole groups.
    """
    return checkpoint_dataframe(
        make_sum_combiner("pairs", "positives")(_to_count_rows(scored, by))
    )


def cumulative_score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return cumulative counts per group and distinct score, for use in threshold-free metrics.

    ``pairs`` and ``positives`` count the rows with that score, ``pairs_reached`` and
    ``positives_reached`` those with at least that score, and ``all_pairs`` and ``all_positives`` the
    whole group. ``level_no`` is the dense rank by descending score. Scans ``scored`` several times.
    """
    totals = [WindowTotal("level_no", F.lit(1), running=True)]
    for name in ("pairs", "positives"):
        totals += [
            WindowTotal(f"{name}_reached", F.col(name), running=True),
            WindowTotal(f"all_{name}", F.col(name)),
        ]
    return with_window_totals(
        _to_count_rows(scored, by),
        by,
        [-F.col("score")],
        totals,
        combine=make_sum_combiner("pairs", "positives"),
    )


def average_precision(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average precision per group: the mean of the precision at each positive pair's score.

    Unlike in MLlib's ranking evaluator, tied pairs share a single threshold. The result is null for a
    group with no positives.
    """
    cumulative_counts = with_window_totals(
        _to_count_rows(scored, by),
        by,
        [-F.col("score")],
        [
            WindowTotal(f"{name}_reached", F.col(name), running=True)
            for name in ("pairs", "positives")
        ],
        combine=make_sum_combiner("pairs", "positives"),
        # A typical customer has too few ties to justify pre-aggregation, and running totals include ties anyway.
        combine_light="customer_id" not in by,
    )
    precision = F.col("positives_reached") / F.col("pairs_reached")
    return cumulative_counts.groupBy(*by).agg(
        F.sum("pairs").alias("pair_count"),
        F.sum("positives").alias("positive_count"),
        F.try_divide(F.sum(F.col("positives") * precision), F.sum("positives")).alias(
            "avg_precision"
        ),
    )


def mean_average_precision(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the primary metric, ``mean_ap``: the unweighted mean of each buyer's average precision."""
    return (
        average_precision(scored, [*by, "customer_id"])
        .groupBy(*by)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLS),
            F.count("avg_precision").alias("buyers"),
            F.avg("avg_precision").alias("mean_ap"),
        )
    )


def threshold_metrics(
    scored: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute binary classification metrics for the prediction ``score > threshold``.

    Precision, recall, F1 and accuracy are 0 when their denominator is zero.
    ``threshold_auc`` is the area under the binary prediction's ROC curve, the mean of the true positive
    and true negative rates. It is not comparable with ``roc_auc``.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return _confusion_counts(scored, by, threshold).select(
        *by,
        (tp + fp + fn + tn).alias("pair_count"),
        (tp + fn).alias("positive_count"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ((F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2).alias(
            "threshold_auc"
        ),
    )


def standard_metrics(
    scored: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the counts and the seven ``METRICS`` per group. ``scored`` should be materialised."""

    def compute_group_metrics() -> list[DataFrame]:
        counts = count_by_score(scored, by)
        return [
            threshold_metrics(counts, by, threshold),
            average_precision(counts, by).select(*by, "avg_precision"),
        ]

    group_metrics, mean_ap_df = run_concurrently(
        scored.sparkSession,
        [compute_group_metrics, lambda: mean_average_precision(scored, by)],
    )
    summaries = [*group_metrics, mean_ap_df.select(*by, "mean_ap")]
    return merge_summaries(summaries, by).select(*by, *COUNT_COLS, *METRICS)


def confusion_cells(
    scored: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Return each group's confusion matrix as four rows of ``bought``, ``predicted`` and ``pair_count``."""
    cells = F.expr(
        "stack(4, true, true, tp, false, true, fp, true, false, fn, false, false, tn)"
    )
    return _confusion_counts(scored, by, threshold).select(
        *by, cells.alias("bought", "predicted", "pair_count")
    )


def precision_recall_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve: point 0 at recall 0, then one per distinct score until recall is 1."""
    has_remaining_positives = F.col("positives_reached") - F.col("positives") < F.col(
        "all_positives"
    )
    field_names = ["point_no", "threshold", "precision_score", "recall_score"]

    def make_point(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(values, field_names))
        )

    start_point = make_point(F.lit(0), F.lit(None), F.lit(1.0), F.lit(0.0))
    score_point = make_point(
        F.col("level_no"),
        F.col("score"),
        F.try_divide("positives_reached", "pairs_reached"),
        F.try_divide("positives_reached", "all_positives"),
    )
    points = F.when(
        F.col("level_no") == 1, F.array(start_point, score_point)
    ).otherwise(F.array(score_point))
    return (
        cumulative_score_counts(count_by_score(scored, by), by)
        .filter(has_remaining_positives)
        .select(*by, F.inline(points))
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    negatives = F.col("pairs") - F.col("positives")
    positives_above = F.col("positives_reached") - F.col("positives") / 2
    auc = F.try_divide(
        F.sum(negatives * positives_above),
        F.sum(negatives).cast("double") * F.sum("positives"),
    )
    return (
        cumulative_score_counts(count_by_score(scored, by), by)
        .groupBy(*by)
        .agg(auc.alias("roc_auc"))
    )


def log_loss(probability_col: str) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true label."""
    label_probability = F.when(F.col(LABEL), F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    return F.avg(-F.log(F.greatest(label_probability, F.lit(_MIN_PROBABILITY))))


def buyer_baselines(labels: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute each buyer's average precision for a constant scorer and a random binary scorer.

    With at most two distinct scores it can be derived from four counts, so no sort is needed.
    """
    is_predicted = random_below(2, seed, "coin", *PAIR_KEY) == 1
    buyer_counts = (
        labels.groupBy("customer_id")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(LABEL).alias("bought"),
            F.count_if(is_predicted).alias("heads"),
            F.count_if(is_predicted & F.col(LABEL)).alias("bought_heads"),
        )
        .filter(F.col("bought") > 0)
    )
    positives = F.col("bought")
    tp = F.col("bought_heads")
    positive_rate = positives / F.col("pairs")
    random_ap = (
        tp * ratio_or_zero(tp, "heads") + (positives - tp) * positive_rate
    ) / positives
    return buyer_counts.select(
        "customer_id", positive_rate.alias("constant_ap"), random_ap.alias("random_ap")
    )


def mean_baselines(baselines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``buyer_baselines`` into the two mean average precisions that any model should beat."""
    means = [
        F.avg(f"{scorer}_ap").alias(f"{scorer}_mean_ap")
        for scorer in ("constant", "random")
    ]
    return baselines.groupBy(*by).agg(F.count("*").alias("buyers"), *means)


def unpivot_metrics(
    report: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot a wide report to one row per group and ``metric``, with its ``metric_value``."""
    metric_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    return report.select(*by, *metric_cols).unpivot(
        list(by), list(metrics), "metric", "metric_value"
    )


def pivot_metrics(
    report: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Pivot on ``pivot_col`` to one row per group and metric, with a column for each of ``pivot_values``."""
    long_df = unpivot_metrics(report, [*by, pivot_col], metrics)
    return (
        long_df.groupBy(*by, "metric")
        .pivot(pivot_col, list(pivot_values))
        .agg(F.avg("metric_value"))
    )


def _to_count_rows(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    if LABEL not in scored.columns:
        return scored
    return scored.select(
        *by,
        "score",
        F.lit(1).alias("pairs"),
        F.col(LABEL).cast("int").alias("positives"),
    )


def _confusion_counts(
    scored: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    positives = F.col("positives")
    negatives = F.col("pairs") - F.col("positives")
    predicted = (F.col("score") > threshold).cast("int")
    cells = {
        "tp": positives * predicted,
        "fp": negatives * predicted,
        "fn": positives * (1 - predicted),
        "tn": negatives * (1 - predicted),
    }
    sums = (
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in cells.items()
    )
    return _to_count_rows(scored, by).groupBy(*by).agg(*sums)
