"""Daily refresh jobs for persisted features and scores."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import AS_OF, CUTOFF, PAIR_KEY
from tillsight.models.learners import FINAL_TREES, Learner
from tillsight.models.serving import Probabilities, ensure_any_model, rescore_day
from tillsight.sources.deliveries import (
    CustomerFeatureStore,
    ItemPopularityStore,
    iter_pending_batches,
)
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

RUN_DAYS = (AS_OF.date() - timedelta(days=1), AS_OF.date())


def daily_batch_rescoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_days: Sequence[date] = RUN_DAYS,
    learner: Learner = FINAL_TREES,
) -> DataFrame:
    """For each run day, refresh all features and rescore every viewed pair with the saved model.

    A model is trained only if the workspace has none. Returns the probability table after the last day.
    """
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    ensure_any_model(shop, workspace, learner)
    for run_day in sorted(run_days):
        rescore_day(shop, workspace, run_day)
    scores = Probabilities(workspace).read()
    return scores.select(
        *PAIR_KEY,
        "run_day",
        "product_view_count",
        "total_purchases",
        "purchase_probability",
    )


def refresh_customer_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    purchases_dir: str | None = None,
) -> DataFrame:
    """Incrementally update customer totals and affinities by merging new purchase files."""
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    store = CustomerFeatureStore(workspace, shop.products)
    batch_log = workspace.table("customer_deliveries")
    for batch in iter_pending_batches(
        batch_log,
        purchases_dir or f"{data_dir}/purchases.parquet",
        shop.origin("products"),
    ):
        store.merge(batch)
    return store.read()


def refresh_item_popularity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    purchases_dir: str | None = None,
    cutoff: date | datetime = CUTOFF,
) -> DataFrame:
    """Merge new purchase files into item buyer counts to shorten the cold start for new products and brands."""
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    store = ItemPopularityStore(workspace, shop.products, cutoff)
    batch_log = workspace.table("item_deliveries")
    lineage = [shop.origin("products"), cutoff]
    for batch in iter_pending_batches(
        batch_log, purchases_dir or f"{data_dir}/purchases.parquet", lineage
    ):
        store.merge(batch)
    return store.read(shop.customers)
