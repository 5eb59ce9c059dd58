"""Per-customer product rankings and top-k hit metrics.

Products are ranked by descending ``score``, then by ascending product id. A buyer is a customer
with at least one positive (purchased) pair in the scored group.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, THRESHOLD
from tillsight.operators.frames import merge_summaries, semi_join
from tillsight.operators.metrics import mean_average_precision, unpivot_metrics, roc_auc
from tillsight.operators.totals import with_row_number
from tillsight.session import run_concurrently

TOP_K = 3
HIT_RATE_CUTOFFS = (1, 2, 3, 5, 10)
HIT_MATRIX_MAX_RANK = 20


def with_rank(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``place``, the 1-based rank of each pair within its group and customer."""
    return with_row_number(scored, [*by, "customer_id"], _ranking_order(), "place")


def get_top_products(
    scores: DataFrame, by: Sequence[str], places: int = TOP_K
) -> DataFrame:
    """Return each customer's top ``places`` products by score."""
    # Up to this threshold, Spark applies the per-customer window group limit before the shuffle.
    if places <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*by, "customer_id").orderBy(*_ranking_order())
        ranked_df = scores.withColumn("place", F.row_number().over(window))
    else:
        ranked_df = with_rank(scores, by)
    return ranked_df.filter(F.col("place") <= places).select(
        *by, "customer_id", F.col("place").cast("int"), "product_id", "score"
    )


def filter_to_buyers(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep all pairs of customers with at least one positive pair."""
    return semi_join(scored, scored.filter(LABEL), *by, "customer_id")


def buyer_hits(scored: DataFrame, by: Sequence[str], places: int = TOP_K) -> DataFrame:
    """Return the rank of each buyer's top positive (``best_place``) and whether it is within ``places`` (``hit``)."""
    buyers = _aggregate_by_customer(scored, by).filter(F.col("positive_count") > 0)
    return buyers.withColumn("hit", F.col("best_place") <= places)


def hit_rates(
    scored: DataFrame, by: Sequence[str], places: Sequence[int] = HIT_RATE_CUTOFFS
) -> DataFrame:
    """Compute ``hit_at_N`` per group: the share of buyers with a positive in their top N, or null without buyers."""
    rates = [
        F.avg((F.col("best_place") <= n).cast("int")).alias(f"hit_at_{n}")
        for n in places
    ]
    return _aggregate_by_customer(scored, by).groupBy(*by).agg(*rates)


def hit_matrix(
    scored: DataFrame, by: Sequence[str], places: int = HIT_MATRIX_MAX_RANK
) -> DataFrame:
    """Return each buyer's ``hits`` for ranks 1 to ``places``: 1 if purchased, 0 if not, padded with -1."""
    positive_ranks = F.collect_list(
        F.when(F.col(LABEL) & (F.col("place") <= places), F.col("place"))
    )

    def encode_hit(rank: Column) -> Column:
        return F.when(rank > F.col("pair_count"), -1).otherwise(
            F.array_contains("bought_places", rank).cast("int")
        )

    buyers = _aggregate_by_customer(
        scored, by, positive_ranks.alias("bought_places")
    ).filter(F.col("positive_count") > 0)
    return buyers.select(
        *by,
        "customer_id",
        F.transform(F.sequence(F.lit(1), F.lit(places)), encode_hit).alias("hits"),
    )


def ranking_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and metric: counts, mean score, mean average precision and hit rates."""
    mean_ap_df = mean_average_precision(scored, by).withColumnsRenamed(
        {"pair_count": "pairs", "positive_count": "bought_pairs"}
    )
    score_stats = scored.groupBy(*by).agg(
        F.count_if(F.col("score") > THRESHOLD).alias("pairs_above_half"),
        F.avg("score").alias("mean_score"),
    )
    report = merge_summaries([mean_ap_df, score_stats, hit_rates(scored, by)], by)
    return unpivot_metrics(report, by, report.columns[len(by) :])


def ranking_quality(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-group metrics that depend only on score order, so they are comparable across scorers."""
    tasks = [
        partial(metric_fn, scored, by)
        for metric_fn in (mean_average_precision, roc_auc, hit_rates)
    ]
    return merge_summaries(run_concurrently(scored.sparkSession, tasks), by)


def _ranking_order() -> list[Column]:
    return [-F.col("score"), F.col("product_id")]


def _aggregate_by_customer(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    best_rank = F.min(F.when(F.col(LABEL), F.col("place"))).alias("best_place")
    return (
        with_rank(scored, by)
        .groupBy(*by, "customer_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(LABEL).alias("positive_count"),
            best_rank,
            *extra_aggs,
        )
    )
