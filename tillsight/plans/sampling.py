"""Jobs that split, sample and rebalance the training pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, SEED
from tillsight.models.datasets import FoldStore, get_or_build_training_features
from tillsight.operators import rebalancing, sampling
from tillsight.operators.features import INITIAL
from tillsight.operators.folds import FOLD_COUNT, fold_summary
from tillsight.operators.frames import union_with_tag
from tillsight.operators.neighbours import NeighbourIndex, to_points
from tillsight.session import run_concurrently
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

SAMPLE_SIZE = 1_000
TRIAL_SIZE = 100_000

# Interpolated values rarely repeat, so dictionary encoding only increases file size.
_SMOTE_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def assign_customer_folds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fold_count: int = FOLD_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Create stratified folds of similar size, grouped by customer, and save the assignment."""
    return FoldStore(
        Shop.open(spark, data_dir), Workspace(spark, work_dir), fold_count, seed
    ).assignment


def fold_sizes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fold_count: int = FOLD_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Report each fold's size and number of purchased pairs to verify that the folds are balanced."""
    return fold_summary(
        assign_customer_folds(spark, data_dir, work_dir, fold_count, seed)
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write labels balanced by oversampling the minority class; return each pair's ``copies`` count."""
    labels = Shop.open(spark, data_dir).labels_training
    balanced_df = (
        Workspace(spark, work_dir)
        .table("oversampled")
        .write(rebalancing.oversample(labels, seed))
    )
    return balanced_df.groupBy(*PAIR_KEY, LABEL).agg(F.count("*").alias("copies"))


def undersample_majority(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write labels balanced by undersampling the majority class; return all pairs with a ``kept`` flag."""
    labels = Shop.open(spark, data_dir).labels_training
    is_sampled = rebalancing.undersampling_predicate(labels, seed)
    Workspace(spark, work_dir).table("undersampled").write(labels.filter(is_sampled))
    return labels.withColumn("kept", is_sampled)


def smote_oversample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the initial training features balanced with SMOTE, and return the synthetic rows."""
    workspace = Workspace(spark, work_dir)
    train_df = _build_initial_training_features(data_dir, workspace)
    synthetic_df = rebalancing.generate_smote_samples(train_df, INITIAL.inputs, seed)
    balanced_df = rebalancing.append_synthetic_samples(
        train_df, synthetic_df, INITIAL.inputs
    )
    balanced_df = workspace.table("smote_balanced").write(
        balanced_df, options=_SMOTE_WRITE_OPTIONS
    )
    return balanced_df.filter(F.col("synthetic_no").isNotNull()).select(
        *synthetic_df.columns
    )


def tomek_links(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find mutual nearest neighbours of opposite classes and write the features without the linked majority rows."""
    workspace = Workspace(spark, work_dir)
    train_df = _build_initial_training_features(data_dir, workspace)
    links = workspace.table("tomek_links").write(
        rebalancing.find_tomek_links(train_df, INITIAL.inputs)
    )
    workspace.table("tomek_cleaned").write(
        rebalancing.drop_linked_majority(train_df, links)
    )
    return links


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    count: int = rebalancing.SMOTE_NEIGHBOURS,
) -> DataFrame:
    """Find approximate nearest neighbours among the purchased training pairs.

    Searches a bounded number of nearby cells. Distances are exact, but a true neighbour may occasionally be missed.
    """
    points = to_points(
        _build_initial_training_features(data_dir, Workspace(spark, work_dir)).filter(
            LABEL
        ),
        INITIAL.inputs,
    )
    return NeighbourIndex.build(points, count).search(points)


def sample_training_rows(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw two reproducible random samples of ``size`` training pairs, one with replacement and one without."""
    labels = Shop.open(spark, data_dir).labels_training
    without_replacement_df, with_replacement_df = run_concurrently(
        spark,
        [
            lambda: sampling.sample_without_replacement(labels, size, seed),
            lambda: sampling.sample_with_replacement(labels, size, seed),
        ],
    )
    return union_with_tag(
        {False: without_replacement_df, True: with_replacement_df}, "with_replacement"
    )


def quick_trial_rows(
    spark: SparkSession, data_dir: str, size: int = TRIAL_SIZE
) -> DataFrame:
    """Return the first ``size`` training pairs ordered by customer and product ID, for quick model trials."""
    return sampling.limit_by_key(Shop.open(spark, data_dir).labels_training, size)


def _build_initial_training_features(data_dir: str, workspace: Workspace) -> DataFrame:
    return get_or_build_training_features(
        Shop.open(workspace.spark, data_dir), workspace, INITIAL
    )
