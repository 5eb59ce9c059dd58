"""Persisted feature tables for the final model, cross-validation and view-level training."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import AS_OF, CUTOFF, LABEL, PAIR_KEY, SEED
from tillsight.operators.cleaning import clean_catalogue
from tillsight.operators.customers import prepare_accounts
from tillsight.operators.features import (
    IMPROVED,
    SPLIT_COL,
    Evidence,
    FeatureSet,
    TrainingStatistics,
    build_catalogue_features,
    build_feature_table,
    finalise_feature_variants,
    build_behaviour_features,
)
from tillsight.operators.folds import FOLD_COUNT, assign_folds
from tillsight.operators.view_examples import view_examples
from tillsight.session import (
    checkpoint_dataframe,
    checkpoint_to_parquet,
    run_concurrently,
    once,
)
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

# Source tables for the training features.
TRAINING_TABLES = (
    "customers",
    "products",
    "purchases",
    "product_views",
    "labels_training",
)

_LABEL_TABLES = {"train": "labels_training", "predict": "labels_predict"}


def build_evidence(
    shop: Shop, cutoff: date | datetime = CUTOFF, as_of: date | datetime = AS_OF
) -> Evidence:
    """Build point-in-time feature sources from raw or staged tables, checkpointing the cleaned catalogue for reuse."""
    evidence = Evidence.before(
        shop.customers,
        _get_clean_catalogue(shop),
        shop.purchases,
        shop.views,
        cutoff,
        as_of,
    )
    return replace(evidence, catalogue=checkpoint_to_parquet(evidence.catalogue))


def _get_clean_catalogue(shop: Shop) -> DataFrame:
    return (
        shop.products.withColumnRenamed("price", "price_pence")
        if shop.cleaned
        else clean_catalogue(shop.products)
    )


def select_split(features: DataFrame, split_name: str) -> DataFrame:
    """Select one split of a stored feature table. Partition pruning skips the other splits' files."""
    return features.filter(F.col(SPLIT_COL) == split_name).drop(SPLIT_COL)


def get_or_build_features(
    shop: Shop,
    workspace: Workspace,
    feature_set: FeatureSet,
    splits: Sequence[str] = ("train", "predict"),
    cutoff: date | datetime = CUTOFF,
    as_of: date | datetime = AS_OF,
    from_parts: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return features for the training and prediction pairs, building them unless already stored.

    ``from_parts`` is an optional builder that produces the same rows from the caller's intermediate results.
    """

    def build() -> DataFrame:
        pairs = {split: shop.table(_LABEL_TABLES[split]) for split in splits}
        return build_feature_table(
            build_evidence(shop, cutoff, as_of),
            shop.labels_training,
            feature_set,
            pairs,
        )

    def build_cache_key(split_names: Collection[str]) -> list:
        lineage = shop.origin(*TRAINING_TABLES, *map(_LABEL_TABLES.get, split_names))
        return [lineage, asdict(feature_set), sorted(split_names), cutoff, as_of]

    table = workspace.table(f"features_{feature_set.name}")
    if table.is_current(build_cache_key(_LABEL_TABLES)):
        return table.read().filter(F.col(SPLIT_COL).isin(*splits))
    return table.ensure(from_parts or build, [SPLIT_COL], build_cache_key(splits))


def get_or_build_training_features(
    shop: Shop, workspace: Workspace, feature_set: FeatureSet = IMPROVED
) -> DataFrame:
    """Return labelled features for the training pairs only, building them unless already stored."""
    return select_split(
        get_or_build_features(shop, workspace, feature_set, ["train"]), "train"
    )


def get_or_build_view_examples(shop: Shop, workspace: Workspace) -> DataFrame:
    """Load or build a table with one labelled row of ``IMPROVED`` features per view of a training pair."""

    def build() -> DataFrame:
        actions = [
            lambda: get_or_build_training_features(shop, workspace),
            lambda: checkpoint_dataframe(_get_clean_catalogue(shop)),
        ]
        train, catalogue = run_concurrently(workspace.spark, actions)
        return view_examples(
            train, shop.views, shop.purchases, catalogue, shop.customers.count()
        )

    return workspace.table("view_examples").ensure(
        build, made_with=shop.origin(*TRAINING_TABLES)
    )


class FoldStore:
    """Persists the customer-to-fold assignment and each fold's feature tables."""

    def __init__(
        self,
        shop: Shop,
        workspace: Workspace,
        fold_count: int = FOLD_COUNT,
        seed: int = SEED,
    ):
        """Load the workspace's fold assignment, or create one if none matches these settings."""
        self._shop = shop
        self._workspace = workspace
        self.fold_count = fold_count
        table = workspace.table("fold_assignment")
        settings = {
            "origin": shop.origin("labels_training"),
            "fold_count": fold_count,
            "seed": seed,
        }
        self.assignment = table.ensure(
            lambda: assign_folds(shop.labels_training, fold_count, seed),
            made_with=settings,
        )
        self._assignment_path = table.require("fold assignment").path
        self._evidence = once(lambda: build_evidence(shop))
        self._behaviour, self._statistics = once(self._describe_behaviour), once(
            self._learn_statistics
        )
        self._products = once(
            lambda feature_set: build_catalogue_features(self._evidence(), feature_set)
        )

    @classmethod
    def reopen(cls, shop: Shop, workspace: Workspace) -> "FoldStore":
        """Open the stored assignment with its original fold count and seed."""
        settings = (
            workspace.table("fold_assignment")
            .require("fold assignment")
            .notes["made_with"]
        )
        return cls(shop, workspace, settings["fold_count"], settings["seed"])

    @property
    def origin(self) -> dict[str, str]:
        """Lineage metadata stored with downstream results, so they are rebuilt when the folds or data change."""
        return {"folds": self._assignment_path, **self._shop.origin(*TRAINING_TABLES)}

    def datasets(
        self, feature_set: FeatureSet, folds: Sequence[int] | None = None
    ) -> dict[int, DataFrame]:
        """Load or build each fold's 'train' and 'valid' rows, with features fitted on its training customers."""
        folds = range(self.fold_count) if folds is None else folds
        if not set(folds) <= set(range(self.fold_count)):
            raise ValueError(
                f"Folds are numbered 0 to {self.fold_count - 1}, not {list(folds)}"
            )
        tables = {
            fold: self._workspace.table(f"folds_{feature_set.name}/fold_{fold}")
            for fold in folds
        }
        cache_key = [self.origin, asdict(feature_set)]
        missing_folds = [
            fold for fold, table in tables.items() if not table.is_current(cache_key)
        ]
        get_fold_features = once(lambda: self._fit_folds(feature_set, missing_folds))

        def build(fold: int) -> DataFrame:
            split = F.when(F.col("fold") == fold, "valid").otherwise("train")
            return (
                get_fold_features()[fold]
                .withColumn("fold", split)
                .withColumnRenamed("fold", SPLIT_COL)
            )

        actions = [
            partial(table.ensure, partial(build, fold), [SPLIT_COL], cache_key)
            for fold, table in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self._workspace.spark, actions)))

    def dataset(self, feature_set: FeatureSet, fold: int) -> DataFrame:
        """Return one fold's dataset without building or reading the others."""
        return self.datasets(feature_set, [fold])[fold]

    def training_features(self, feature_set: FeatureSet) -> DataFrame:
        """Like ``get_or_build_training_features``, but share the behaviour and product features with the folds."""

        def build() -> DataFrame:
            fit_statistics = partial(
                TrainingStatistics.of, self._evidence(), self._shop.labels_training
            )
            actions = [
                self._behaviour,
                partial(self._products, feature_set),
                fit_statistics,
            ]
            behaviour, products, statistics = run_concurrently(
                self._workspace.spark, actions
            )
            (features,) = finalise_feature_variants(
                behaviour.filter(F.col(LABEL).isNotNull()),
                feature_set,
                products,
                [statistics],
            )
            return features.select(
                F.lit("train").alias(SPLIT_COL), *PAIR_KEY, LABEL, *feature_set.inputs
            )

        return select_split(
            get_or_build_features(
                self._shop, self._workspace, feature_set, ["train"], from_parts=build
            ),
            "train",
        )

    def median_birth_year(self, fold: int) -> int | None:
        """Return the median used to impute missing birth years in this fold's features."""
        return self._statistics(fold).median_birth_year

    def _fit_folds(
        self, feature_set: FeatureSet, folds: Sequence[int]
    ) -> dict[int, DataFrame]:
        actions = [self._behaviour, partial(self._products, feature_set)]
        actions += [partial(self._statistics, fold) for fold in folds]
        behaviour, products, *statistics = run_concurrently(
            self._workspace.spark, actions
        )
        return dict(
            zip(
                folds,
                finalise_feature_variants(behaviour, feature_set, products, statistics),
            )
        )

    def _describe_behaviour(self) -> DataFrame:
        """Build and checkpoint the expensive behaviour features, which all folds and feature sets share."""
        evidence = self._evidence()
        folds = self.assignment.select("customer_id", "fold")
        # Rebalance so that the accounts side is redistributed; otherwise all pairs would be shuffled to match this join.
        accounts = folds.join(
            prepare_accounts(evidence.customers), "customer_id", "left"
        ).hint("rebalance")
        return checkpoint_to_parquet(
            build_behaviour_features(
                self._shop.labels_training,
                evidence.activity,
                evidence.catalogue,
                accounts,
            )
        )

    def _learn_statistics(self, fold: int) -> TrainingStatistics:
        return TrainingStatistics.of(
            self._evidence(), self.assignment.filter(F.col("fold") != fold)
        )
