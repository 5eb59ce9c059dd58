"""Incrementally updated per-customer view counts by product, product type and brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import VIEW_KEY
from tillsight.operators.items import (
    ITEM_COLS,
    explode_item_levels,
    with_catalogue,
    with_catalogue_salted,
)
from tillsight.operators.totals import skewed_group_predicate
from tillsight.sources.increments import KeyedTable
from tillsight.sources.store import Workspace
from tillsight.streaming.views import start_batches

_UPSERT_KEY = ["customer_id", *ITEM_COLS]
_MERGE_AGGREGATIONS = {"view_count": F.sum, "last_viewed_at": F.max}


class LiveViewCounts:
    """View counts upserted on each micro-batch: new keys are inserted and existing counts are incremented.

    There is no watermark, because views must be counted however late they arrive. The counts are committed
    together with their batch ID, so a batch replayed after a restart is not double-counted.

    Views of hot products are salted to spread them across tasks. The initial hot keys come from
    ``historical_views``, and any batch that has hot keys of its own replaces them.
    """

    def __init__(
        self, workspace: Workspace, products: DataFrame, historical_views: DataFrame
    ):
        self.is_hot = skewed_group_predicate(historical_views, ["product_id"])
        self._products = products
        self._checkpoint_dir = workspace.folder("view_counts_checkpoint")
        self._counts = KeyedTable(
            workspace.spark,
            workspace.folder("view_totals"),
            _UPSERT_KEY,
            on_conflict=_MERGE_AGGREGATIONS,
        )

    def run(self, views: DataFrame, trigger_interval: str | None = None) -> None:
        start_batches(
            views.select(*VIEW_KEY),
            self.apply_batch,
            self._checkpoint_dir,
            trigger_interval,
        ).awaitTermination()

    def apply_batch(self, views: DataFrame, batch_id: int) -> None:
        expected_batch_id = self._counts.progress(-1) + 1
        if batch_id < expected_batch_id:
            return
        if batch_id > expected_batch_id:
            raise ValueError(
                f"The counts in {self._counts.path} lack batch {expected_batch_id}; start again in a new folder"
            )
        counts = (
            explode_item_levels(self._with_catalogue(views))
            .groupBy(*_UPSERT_KEY)
            .agg(
                F.count("*").alias("view_count"),
                F.max("viewed_at").alias("last_viewed_at"),
            )
        )
        self._counts.upsert(counts, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _with_catalogue(self, views: DataFrame) -> DataFrame:
        if (is_hot := skewed_group_predicate(views, ["product_id"])) is not None:
            self.is_hot = is_hot
        if self.is_hot is None:
            return with_catalogue(views, self._products)
        return with_catalogue_salted(views, self._products, self.is_hot)
