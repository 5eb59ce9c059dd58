"""Jobs that evaluate the logged scores of all models against actual purchases.

Null, NaN and out-of-range scores (outside [0, 1]) are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, SEED, THRESHOLD
from tillsight.functions import statistics
from tillsight.models.datasets import FoldStore
from tillsight.operators import calibration, metrics, ranking, segments
from tillsight.operators.customers import median_birth_year
from tillsight.operators.features import IMPROVED
from tillsight.operators.items import count_by_pair
from tillsight.operators.outcomes import filter_valid_scores, with_outcome
from tillsight.session import checkpoint_dataframe, run_concurrently
from tillsight.sources.csv_files import read_scores
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

MODEL_GROUP_KEYS = ["model_name"]

# The logged models were trained on balanced classes.
LOGGED_PRIOR = 0.5


def analyse_test_predictions(
    spark: SparkSession, data_dir: str, scores_path: str, work_dir: str | None = None
) -> DataFrame:
    """Read scores from CSV, join the actual outcomes, and report mean average precision and hit rates.

    Writes the labelled pairs, the pairs scoring above 0.5 and the report to the workspace.
    """
    purchases = Shop.open(spark, data_dir).purchases
    workspace = Workspace(spark, work_dir)
    scores = filter_valid_scores(read_scores(spark, scores_path))
    labelled_scores = workspace.table("scored_outcomes").write(
        with_outcome(scores, purchases)
    )
    report, _ = run_concurrently(
        spark,
        [
            lambda: workspace.table("ranking_report").write(
                ranking.ranking_report(labelled_scores, MODEL_GROUP_KEYS)
            ),
            lambda: workspace.table("likely_purchases").write(
                labelled_scores.filter(F.col("score") > THRESHOLD)
            ),
        ],
    )
    return report


def view_count_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision for a baseline that ranks each customer's products by view count."""
    shop = Shop.open(spark, data_dir)
    labelled_scores = checkpoint_dataframe(
        with_outcome(count_by_pair(shop.views, "score"), shop.purchases)
    )
    return metrics.mean_average_precision(labelled_scores).withColumnRenamed(
        "positive_count", "bought_pairs"
    )


def dummy_baselines(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Compute mean average precision for the constant and random baselines that any model should beat."""
    return metrics.mean_baselines(
        metrics.buyer_baselines(Shop.open(spark, data_dir).labels_training, seed)
    )


def fold_baselines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute the dummy baselines on each fold's held-out customers, for comparison with cross-validation results."""
    shop = Shop.open(spark, data_dir)
    customer_folds = FoldStore(
        shop, Workspace(spark, work_dir), seed=seed
    ).assignment.select("customer_id", "fold")
    buyer_baselines = metrics.buyer_baselines(shop.labels_training, seed)
    return metrics.mean_baselines(
        buyer_baselines.join(customer_folds, "customer_id"), ["fold"]
    )


def correct_prior(
    spark: SparkSession, data_dir: str, sampled_prior: float = LOGGED_PRIOR
) -> DataFrame:
    """Convert scores from models trained on rebalanced classes to purchase probabilities using prior correction."""
    shop = Shop.open(spark, data_dir)
    true_prior = shop.labels_training.agg(F.avg(F.col(LABEL).cast("int"))).scalar()
    corrected = statistics.correct_prior(
        F.col("score"), true_prior=F.col("true_prior"), sampled_prior=sampled_prior
    )
    return (
        filter_valid_scores(shop.logged_scores)
        .select(*MODEL_GROUP_KEYS, *PAIR_KEY, "score", true_prior.alias("true_prior"))
        .withColumn("purchase_probability", corrected)
    )


def customer_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per model and customer."""
    return metrics.average_precision(
        _materialise_labelled_scores(spark, data_dir),
        [*MODEL_GROUP_KEYS, "customer_id"],
    )


def metric_report(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the seven standard metrics per model, starting with mean average precision across customers."""
    return metrics.standard_metrics(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, threshold
    )


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the metric report to one row per model and metric for charting."""
    return metrics.unpivot_metrics(metric_report(spark, data_dir), MODEL_GROUP_KEYS)


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all thresholds."""
    return metrics.roc_auc(_load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix at ``threshold``."""
    return metrics.confusion_cells(
        _load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, threshold
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, using the distinct scores as thresholds."""
    return metrics.precision_recall_points(
        _load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS
    )


def quantile_calibration(
    spark: SparkSession, data_dir: str, bins: int = calibration.QUANTILE_BINS
) -> DataFrame:
    """Compare predicted and actual purchase rates in score quantile bins of roughly equal size."""
    return calibration.calibration_by_quantile(
        _load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, bins
    )


def approx_quantile_calibration(
    spark: SparkSession, data_dir: str, bins: int = calibration.QUANTILE_BINS
) -> DataFrame:
    """Compute quantile calibration with approximate bin edges, which is cheaper for very large score sets."""
    return calibration.calibration_by_approx_quantile(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, bins
    )


def uniform_calibration(
    spark: SparkSession, data_dir: str, bins: int = calibration.UNIFORM_BINS
) -> DataFrame:
    """Compare predicted and actual purchase rates in equal-width score bins."""
    return calibration.calibration_by_uniform_bin(
        _load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, bins
    )


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair count and purchase rate for each one-percent score bucket."""
    return calibration.calibration_by_percent(
        _load_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS
    )


def mean_score_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores for new and existing customers, split by purchase outcome."""
    return segments.mean_scores(
        _load_labelled_scores(spark, data_dir),
        Shop.open(spark, data_dir).customers,
        MODEL_GROUP_KEYS,
    )


def top_products_per_customer(
    spark: SparkSession, data_dir: str, places: int = ranking.TOP_K
) -> DataFrame:
    """Return the top ``places`` product recommendations per model and customer."""
    return ranking.get_top_products(
        filter_valid_scores(Shop.open(spark, data_dir).logged_scores),
        MODEL_GROUP_KEYS,
        places,
    )


def buyer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored pairs for customers with at least one purchase. Ranking metrics use these rows."""
    return ranking.filter_to_buyers(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS
    )


def customer_hits(
    spark: SparkSession, data_dir: str, places: int = ranking.TOP_K
) -> DataFrame:
    """Flag whether each buyer purchased any of their top ``places`` products."""
    return ranking.buyer_hits(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, places
    )


def top_n_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers who purchased any of their top k products, for k = 1, 2, 3, 5 and 10."""
    return ranking.hit_rates(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS
    )


def hit_rate_by_segment(
    spark: SparkSession, data_dir: str, places: int = ranking.TOP_K
) -> DataFrame:
    """Compute the hit rate by gender, country and birth year."""
    return segments.segment_hit_rates(
        _materialise_labelled_scores(spark, data_dir),
        Shop.open(spark, data_dir).customers,
        MODEL_GROUP_KEYS,
        places,
    )


def map_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision by gender, country and birth year, including new customers."""
    shop = Shop.open(spark, data_dir)
    median_year = median_birth_year(shop.customers, shop.labels_training)
    return segments.segment_precision(
        _materialise_labelled_scores(spark, data_dir),
        shop.customers,
        MODEL_GROUP_KEYS,
        IMPROVED.countries,
        median_year,
    )


def ranked_hit_matrix(
    spark: SparkSession, data_dir: str, places: int = ranking.HIT_MATRIX_MAX_RANK
) -> DataFrame:
    """Return purchase indicators for each buyer's top ``places`` products, in rank order."""
    return ranking.hit_matrix(
        _materialise_labelled_scores(spark, data_dir), MODEL_GROUP_KEYS, places
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.open(spark, data_dir)
    return with_outcome(filter_valid_scores(shop.logged_scores), shop.purchases)


def _materialise_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the result of ``_load_labelled_scores`` for metrics that read it multiple times."""
    return checkpoint_dataframe(_load_labelled_scores(spark, data_dir))
