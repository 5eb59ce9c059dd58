"""Persisted purchase features, updated incrementally without rereading earlier purchases.

A batch consists of the files added to the purchases directory since the last run. Its rows may have
any purchase date, so late-arriving data needs no special handling. A manifest tracks the merged
files. If one of them is rewritten or removed, or the catalogue or cutoff changes, the stored features
are stale and the next batch is a full refresh from all files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.times import timestamp_literal
from tillsight.operators.frames import skew_aware_join
from tillsight.operators.items import (
    ITEM_COLS,
    on_sale_share,
    explode_item_levels,
    purchase_totals,
    with_catalogue,
    with_log_popularity,
)
from tillsight.session import checkpoint_dataframe
from tillsight.sources.increments import KeyedTable
from tillsight.sources.shop import get_schema_ddl
from tillsight.sources.store import StoredTable, Workspace

_CUSTOMER_ITEM_KEY = ["customer_id", *ITEM_COLS]
_FILE_IDENTITY_COLUMNS = ["path", "length", "modificationTime"]
# Sentinel item level and item key for the row that holds a customer's totals.
_EVERYTHING = "all"


@dataclass(frozen=True)
class FileBatch:
    """A manifest version: ``files`` lists all files known at that point, and those flagged ``new`` form the batch."""

    number: int
    files: DataFrame

    @cached_property
    def from_scratch(self) -> bool:
        return self.files.filter("NOT new").isEmpty()

    @property
    def purchases(self) -> DataFrame:
        paths = [row.path for row in self.files.filter("new").select("path").collect()]
        return self.files.sparkSession.read.schema(get_schema_ddl("purchases")).parquet(
            *paths
        )


def iter_pending_batches(
    manifest: StoredTable, purchases_path: str, made_with: Any
) -> Iterator[FileBatch]:
    """Yield the batches to merge: the previous one, in case its merge was interrupted, then any new files.

    ``made_with`` captures every dependency of the stored features other than the purchases.
    """

    def get_latest_batch() -> FileBatch:
        return FileBatch(manifest.require("ledger").number, manifest.read())

    # Only file metadata (path, size and modification time) is read, not file contents.
    current_files = (
        manifest.spark.read.format("binaryFile")
        .load(purchases_path)
        .select(*_FILE_IDENTITY_COLUMNS)
    )
    flagged_files = current_files.withColumn("new", F.lit(True))
    if (
        manifest.is_current(made_with)
        and manifest.read()
        .join(current_files, _FILE_IDENTITY_COLUMNS, "left_anti")
        .isEmpty()
    ):
        yield get_latest_batch()
        flagged_files = current_files.join(
            manifest.read().withColumn("new", F.lit(False)),
            _FILE_IDENTITY_COLUMNS,
            "left",
        ).fillna({"new": True})
        if flagged_files.filter("new").isEmpty():
            return
    manifest.write(flagged_files, made_with=made_with)
    yield get_latest_batch()


class CustomerFeatureStore:
    """Per-customer purchase totals and item affinities.

    Only counts are stored; ratios are computed on read. A purchase therefore updates four rows
    instead of every row for that customer.
    """

    def __init__(self, workspace: Workspace, products: DataFrame):
        self._products = products
        self._counts = KeyedTable(
            workspace.spark, workspace.folder("customer_counts"), _CUSTOMER_ITEM_KEY
        )

    def merge(self, batch: FileBatch) -> None:
        """Merge a batch idempotently. An already merged batch is skipped without being read."""
        if self._counts.progress(default=0) >= batch.number:
            return
        counts = self._count(batch.purchases)
        if batch.from_scratch:
            self._counts.replace(counts, batch.number)
        else:
            self._counts.add_counts(checkpoint_dataframe(counts), batch.number)

    def read(self) -> DataFrame:
        counts = self._counts.read()
        is_total = F.col("item_level") == _EVERYTHING
        totals = counts.filter(is_total).select(
            "customer_id",
            F.col("purchase_count").alias("total_purchases"),
            on_sale_share().alias("on_sale_share"),
        )
        affinity = (F.col("purchase_count") / F.col("total_purchases")).alias(
            "affinity"
        )
        return skew_aware_join(counts.filter(~is_total), totals, "customer_id").select(
            *_CUSTOMER_ITEM_KEY,
            "purchase_count",
            "total_purchases",
            affinity,
            "on_sale_share"
        )

    def _count(self, purchases: DataFrame) -> DataFrame:
        item_counts = (
            explode_item_levels(with_catalogue(purchases, self._products))
            .groupBy(*_CUSTOMER_ITEM_KEY)
            .agg(F.count("*").alias("purchase_count"))
        )
        totals = (
            purchase_totals(purchases, self._products)
            .withColumnRenamed("total_purchases", "purchase_count")
            .withColumns(dict.fromkeys(ITEM_COLS, F.lit(_EVERYTHING)))
        )
        return item_counts.unionByName(totals, allowMissingColumns=True)


class ItemPopularityStore:
    """Exact per-item counts of distinct buyers, and of those who first bought the item at or after ``cutoff``.

    Distinct counts are not additive, so a separate state table tracks each customer-item pair and whether
    it has a purchase before the cutoff. The counts are updated with the deltas that a batch causes in
    the state table, and are written before it.
    """

    def __init__(
        self, workspace: Workspace, products: DataFrame, cutoff: date | datetime
    ):
        self._products, self._cutoff = products, cutoff
        self._buyers = KeyedTable(
            workspace.spark, workspace.folder("item_buyers"), _CUSTOMER_ITEM_KEY
        )
        self._counts = KeyedTable(
            workspace.spark, workspace.folder("item_popularity"), ITEM_COLS, "item_key"
        )

    def merge(self, batch: FileBatch) -> None:
        """Merge a batch idempotently. An already merged batch is skipped without being read."""
        if self._buyers.progress(default=0) >= batch.number:
            return
        changes = self._changes(batch)
        is_full_refresh = batch.from_scratch
        if self._counts.progress(default=0) < batch.number:
            # An existing buyer changes only when a late-arriving row reveals a purchase before the cutoff.
            new_buyers_delta = F.count_if(~F.col("early")) - F.count_if("known")
            buyers_delta = F.count_if(~F.col("known"))
            deltas = changes.groupBy(*ITEM_COLS).agg(
                buyers_delta.alias("buyers"), new_buyers_delta.alias("new_buyers")
            )
            (self._counts.replace if is_full_refresh else self._counts.add_counts)(
                deltas, batch.number
            )
        (self._buyers.replace if is_full_refresh else self._buyers.upsert)(
            changes.drop("known"), batch.number
        )

    def read(self, customers: DataFrame) -> DataFrame:
        """Return ``buyers``, ``new_buyers`` and log popularity for each item."""
        return with_log_popularity(self._counts.read(), customers)

    def _changes(self, batch: FileBatch) -> DataFrame:
        """Return the customer-item rows that the batch inserts or updates in the buyers table."""
        bought_before_cutoff = F.bool_or(
            F.col("purchased_at") < timestamp_literal(self._cutoff)
        ).alias("early")
        item_purchases = explode_item_levels(
            with_catalogue(batch.purchases, self._products)
        )
        buyers = checkpoint_dataframe(
            item_purchases.groupBy(*_CUSTOMER_ITEM_KEY).agg(bought_before_cutoff)
        )
        if batch.from_scratch:
            return buyers.withColumn("known", F.lit(False))
        existing_buyers = self._buyers.read(
            buyers.select(*_CUSTOMER_ITEM_KEY)
        ).withColumnRenamed("early", "was_early")
        changes = buyers.join(existing_buyers, _CUSTOMER_ITEM_KEY, "left").filter(
            "was_early IS NULL OR early AND NOT was_early"
        )
        return checkpoint_dataframe(
            changes.select(
                *buyers.columns, F.col("was_early").isNotNull().alias("known")
            )
        )
