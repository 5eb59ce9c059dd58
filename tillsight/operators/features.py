"""Build the feature table, with one row of model features per customer-product pair.

The table is built from three parts, so that each is only recomputed when its inputs change:

* ``build_catalogue_features``: product-level features. Independent of any labels.
* ``build_behaviour_features``: the customer's view and purchase history. Independent of any labels.
* ``TrainingStatistics``: popularity and the median birth year. Fitted on training customers only.

``FittedFeatures`` joins them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import AS_OF, CUTOFF, LABEL, PAIR_KEY, UNKNOWN
from tillsight.functions.encoding import one_hot_column_names, one_hot
from tillsight.functions.statistics import log_popularity, ratio_or_zero
from tillsight.operators import catalogue as catalogue_ops
from tillsight.operators.cleaning import get_history_purchases, with_days_on_site
from tillsight.operators.customers import (
    prepare_accounts,
    fill_demographics,
    median_birth_year,
)
from tillsight.operators.embedding import component_names, embed_brands
from tillsight.operators.frames import (
    broadcast_if_small,
    skew_aware_join,
    merge_summaries,
    union_all,
)
from tillsight.operators.items import (
    ITEM_COLS,
    ITEM_LEVELS,
    item_buyers,
    on_sale_share,
    with_catalogue,
)
from tillsight.operators.totals import WindowTotal, with_window_totals
from tillsight.session import (
    checkpoint_dataframe,
    checkpoint_to_parquet,
    run_concurrently,
)

SPLIT_COL = "data_split"
VIEW_COUNT_COLS = tuple(f"{level}_view_count" for level in ITEM_LEVELS)
POPULARITY_COLS = tuple(f"{level}_log_popularity" for level in ITEM_LEVELS)

_BASIC_INPUTS = (
    *("is_female", "year_of_birth", "is_premier", "new_customer"),
    *("price_pence", "on_sale", "days_on_site"),
    *VIEW_COUNT_COLS,
    *POPULARITY_COLS,
    *(f"{level}_affinity" for level in ITEM_LEVELS),
    *("total_purchases", "on_sale_share"),
)
_PRODUCT_SIMILARITY_INPUTS = (
    *(
        "type_price_index",
        "type_female_index",
        "price_to_type",
        "price_to_brand",
        "brand_female_share",
    ),
    *component_names(),
)
# Features that depend only on the product, not on the customer or the date.
PRODUCT_INPUTS = ("price_pence", "on_sale", *_PRODUCT_SIMILARITY_INPUTS)
# Columns from ``build_behaviour_features`` that ``finish`` consumes rather than passes through.
_BEHAVIOUR_COLS = {*_BASIC_INPUTS, "country"}
# At 17 numeric features per product, this is about 60 MB. Larger catalogues use a shuffle join.
_MAX_BROADCAST_PRODUCTS = 400_000


@dataclass(frozen=True)
class FeatureSet:
    """A named selection of model features.

    ``countries`` are one-hot encoded. ``similarity`` adds the features that compare a product's price,
    buyer demographics and brand with those of other products. ``dropped`` features are excluded.
    """

    name: str
    countries: tuple[str, ...]
    similarity: bool = False
    dropped: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        similarity_cols = (
            ("type_spend", *_PRODUCT_SIMILARITY_INPUTS) if self.similarity else ()
        )
        country_cols = one_hot_column_names("country", self.countries).values()
        return [
            name
            for name in (*_BASIC_INPUTS, *similarity_cols, *country_cols)
            if name not in self.dropped
        ]


# The countries are the shop's largest markets.
INITIAL = FeatureSet(
    "initial",
    (
        "UK",
        "France",
        "United States",
        "Germany",
        "Australia",
        "Russia",
        "Italy",
        "Spain",
        "Denmark",
        UNKNOWN,
    ),
)
IMPROVED = FeatureSet(
    "improved",
    ("UK", "France", "United States", "Germany", UNKNOWN),
    similarity=True,
    dropped=("new_customer", "is_premier", "product_affinity"),
)


@dataclass(frozen=True)
class Evidence:
    """Source tables for feature engineering. Outcomes are excluded to prevent target leakage.

    ``catalogue`` is cleaned, and ``history`` holds only purchases from before the cutoff.
    """

    customers: DataFrame
    catalogue: DataFrame
    history: DataFrame
    views: DataFrame

    @classmethod
    def before(
        cls,
        customers: DataFrame,
        catalogue: DataFrame,
        purchases: DataFrame,
        views: DataFrame,
        cutoff: date | datetime = CUTOFF,
        as_of: date | datetime = AS_OF,
    ) -> "Evidence":
        """Keep ``purchases`` before ``cutoff`` and add ``days_on_site`` at ``as_of`` to the cleaned ``catalogue``."""
        products = with_days_on_site(catalogue, as_of).select(
            "product_id",
            "product_type",
            "brand",
            "price_pence",
            "on_sale",
            "days_on_site",
        )
        return cls(customers, products, get_history_purchases(purchases, cutoff), views)

    @property
    def activity(self) -> DataFrame:
        """One row per view or purchase event, in the schema that ``build_behaviour_features`` expects."""
        return union_all(
            [
                self.views.select(*PAIR_KEY, F.lit(1).alias("views")),
                self.history.select(*PAIR_KEY, F.lit(1).alias("units")),
            ]
        )

    def behaviour_of(self, pairs: DataFrame | None) -> DataFrame:
        return build_behaviour_features(
            pairs, self.activity, self.catalogue, prepare_accounts(self.customers)
        )


@dataclass(frozen=True)
class TrainingStatistics:
    """Statistics fitted on the training customers, shared by all feature sets."""

    item_buyers: DataFrame
    median_birth_year: int | None
    customer_count: int

    @classmethod
    def of(cls, evidence: Evidence, train_pairs: DataFrame) -> "TrainingStatistics":
        train_customers = checkpoint_dataframe(
            train_pairs.select("customer_id").distinct()
        )
        train_history = evidence.history.join(
            train_customers, "customer_id", "left_semi"
        )
        jobs = [
            lambda: checkpoint_dataframe(
                item_buyers(train_history, evidence.catalogue)
            ),
            lambda: median_birth_year(evidence.customers, train_customers),
            evidence.customers.count,
        ]
        return cls(*run_concurrently(train_pairs.sparkSession, jobs))


@dataclass(frozen=True)
class FittedFeatures:
    """Statistics fitted on the training customers, plus one row of features per product."""

    feature_set: FeatureSet
    median_birth_year: int | None
    customer_count: int
    products: DataFrame

    @classmethod
    def of(
        cls,
        feature_set: FeatureSet,
        products: DataFrame,
        statistics: TrainingStatistics,
    ) -> "FittedFeatures":
        """Join product, type and brand buyer counts to the output of ``build_catalogue_features``."""
        for level, key_col in ITEM_LEVELS.items():
            buyer_counts = statistics.item_buyers.filter(
                F.col("item_level") == level
            ).select(
                F.col("item_key")
                .try_cast(products.schema[key_col].dataType)
                .alias(key_col),
                F.col("buyers").alias(f"{level}_buyers"),
            )
            # Use a full outer join for products, since a delisted product can still have buyers.
            products = (
                products.join(buyer_counts, key_col, "full")
                if level == "product"
                else skew_aware_join(products, buyer_counts, key_col)
            )
        return cls(
            feature_set,
            statistics.median_birth_year,
            statistics.customer_count,
            checkpoint_dataframe(products),
        )

    def finish(self, behaviour: DataFrame) -> DataFrame:
        """Transform ``build_behaviour_features`` output into passthrough columns followed by the model features."""
        return self._inputs_of(self._with_products(behaviour), behaviour.columns)

    def _with_products(self, behaviour: DataFrame) -> DataFrame:
        return behaviour.join(self._product_inputs, "product_id", "left")

    def _inputs_of(self, df: DataFrame, behaviour_cols: Sequence[str]) -> DataFrame:
        feature_exprs = one_hot(F.col("country"), "country", self.feature_set.countries)
        for level in ITEM_LEVELS:
            buyer_count = F.coalesce(f"{level}_buyers", F.lit(0))
            feature_exprs[f"{level}_log_popularity"] = log_popularity(
                buyer_count, F.lit(self.customer_count)
            )
        if self.feature_set.similarity:
            df = df.fillna(0.0, list(_PRODUCT_SIMILARITY_INPUTS))
            feature_exprs["type_spend"] = type_spend()
        passthrough_cols = [
            name for name in behaviour_cols if name not in _BEHAVIOUR_COLS
        ]
        imputed = fill_demographics(df, self.median_birth_year)
        return imputed.withColumns(feature_exprs).select(
            *passthrough_cols, *self.feature_set.inputs
        )

    @cached_property
    def _product_inputs(self) -> DataFrame:
        return broadcast_if_small(
            self.products.drop("product_type", "brand"), _MAX_BROADCAST_PRODUCTS
        )


def finalise_feature_variants(
    behaviour: DataFrame,
    feature_set: FeatureSet,
    products: DataFrame,
    statistics: Sequence[TrainingStatistics],
) -> list[DataFrame]:
    """Return the result of ``FittedFeatures.finish`` for each entry in ``statistics``, e.g. one per fold.

    Buyer counts for all variants are added to the products first, so pairs are joined to products only once.
    """
    if len(statistics) == 1:
        return [
            FittedFeatures.of(feature_set, products, statistics[0]).finish(behaviour)
        ]
    stats_by_variant = {f"fit_{i}": stats for i, stats in enumerate(statistics)}
    buyer_counts = [
        stats.item_buyers.withColumnRenamed("buyers", name)
        for name, stats in stats_by_variant.items()
    ]
    merged_counts = merge_summaries(buyer_counts, ITEM_COLS).select(
        *ITEM_COLS, F.struct(*stats_by_variant).alias("buyers")
    )
    shared_fit = FittedFeatures.of(
        feature_set, products, replace(statistics[0], item_buyers=merged_counts)
    )
    joined = checkpoint_to_parquet(shared_fit._with_products(behaviour))

    def finalise_variant(name: str, stats: TrainingStatistics) -> DataFrame:
        fitted = replace(
            shared_fit,
            median_birth_year=stats.median_birth_year,
            customer_count=stats.customer_count,
        )
        variant_counts = {
            f"{level}_buyers": F.col(f"{level}_buyers.{name}") for level in ITEM_LEVELS
        }
        return fitted._inputs_of(joined.withColumns(variant_counts), behaviour.columns)

    return [finalise_variant(name, stats) for name, stats in stats_by_variant.items()]


def type_spend() -> Column:
    """Return the product type's price index if the customer has purchased that type, otherwise 0."""
    return F.when(F.col("type_affinity") > 0, F.col("type_price_index")).otherwise(0.0)


def build_behaviour_features(
    pairs: DataFrame | None,
    activity: DataFrame,
    catalogue: DataFrame,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``pairs`` and add the customer's view counts, affinities, totals and account attributes.

    ``activity`` may have any number of rows per pair, with counts of ``views`` and purchased ``units``.
    If ``pairs`` is None, features are built for every viewed pair. Extra columns in either input
    are kept, aggregated to their maximum per pair.

    All aggregates are sums within a single customer, so the pairs are unioned with the activity
    and shuffled by customer once, instead of being joined to seven separate aggregates.
    """
    combined = activity.withColumn(
        "_wanted", F.col("views") > 0 if pairs is None else F.lit(False)
    )
    if pairs is not None:
        combined = union_all([pairs.withColumn("_wanted", F.lit(True)), combined])
    extra_cols = combined.drop(*PAIR_KEY, "views", "units", "_wanted").columns

    # Joining a large catalogue already co-locates each pair's rows, so pre-aggregate them before the next shuffle.
    by_pair = with_catalogue(combined, catalogue, "on_sale").groupBy(
        *PAIR_KEY, "product_type", "brand", "on_sale"
    )
    pair_totals = by_pair.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(f"product_{name}")
            for name in ("views", "units")
        ),
        *(F.max(name).alias(name) for name in ("_wanted", *extra_cols)),
    )

    units = F.col("product_units")
    on_sale = F.col("on_sale")
    window_totals = [
        *(
            WindowTotal(
                f"{level}_{name}",
                F.col(f"product_{name}"),
                within=(ITEM_LEVELS[level],),
            )
            for level in ("type", "brand")
            for name in ("views", "units")
        ),
        WindowTotal("total_purchases", units),
        WindowTotal("on_sale_purchases", F.when(on_sale, units).otherwise(0)),
        WindowTotal(
            "flagged_purchases", F.when(on_sale.isNotNull(), units).otherwise(0)
        ),
    ]
    with_totals = with_window_totals(
        pair_totals,
        ["customer_id"],
        [F.col("product_id")],
        window_totals,
        gauge=combined,
        attributes=accounts,
    )

    feature_exprs = [
        F.col("total_purchases"),
        F.coalesce(on_sale_share(), F.lit(0.0)).alias("on_sale_share"),
    ]
    for level, key_col in ITEM_LEVELS.items():
        has_key = F.col(key_col).isNotNull()
        view_count = F.col(f"{level}_views")
        affinity = ratio_or_zero(
            F.when(has_key, F.col(f"{level}_units")), "total_purchases"
        )
        feature_exprs += [
            F.when(has_key & (view_count > 0), view_count).alias(f"{level}_view_count"),
            affinity.alias(f"{level}_affinity"),
        ]
    account_cols = [] if accounts is None else accounts.drop("customer_id").columns
    return with_totals.filter("_wanted").select(
        *PAIR_KEY, *extra_cols, *account_cols, *feature_exprs
    )


def build_catalogue_features(evidence: Evidence, feature_set: FeatureSet) -> DataFrame:
    """Build the label-independent product features, with one row per catalogue entry."""
    products = evidence.catalogue
    if not feature_set.similarity:
        return checkpoint_dataframe(products)

    def compute_type_and_brand_stats() -> tuple[DataFrame, DataFrame]:
        gender_counts = checkpoint_dataframe(
            catalogue_ops.with_gender_counts(
                products, evidence.history, evidence.customers
            )
        )
        return checkpoint_dataframe(
            catalogue_ops.compute_type_indexes(gender_counts)
        ), catalogue_ops.brand_female_shares(gender_counts)

    with_zscores, (type_stats, brand_stats), embeddings = run_concurrently(
        products.sparkSession,
        [
            lambda: checkpoint_dataframe(catalogue_ops.with_price_zscores(products)),
            compute_type_and_brand_stats,
            lambda: embed_brands(products),
        ],
    )
    brand_stats = brand_stats.drop("known_purchases").join(embeddings, "brand")
    return skew_aware_join(
        skew_aware_join(with_zscores, type_stats, "product_type"), brand_stats, "brand"
    )


def fit_features(
    evidence: Evidence, train_pairs: DataFrame, feature_set: FeatureSet
) -> FittedFeatures:
    """Build the catalogue features, and fit popularity and the median birth year on ``train_pairs``."""
    products, statistics = run_concurrently(
        train_pairs.sparkSession,
        [
            lambda: build_catalogue_features(evidence, feature_set),
            lambda: TrainingStatistics.of(evidence, train_pairs),
        ],
    )
    return FittedFeatures.of(feature_set, products, statistics)


def build_feature_table(
    evidence: Evidence,
    train_pairs: DataFrame,
    feature_set: FeatureSet,
    splits: Mapping[str, DataFrame],
) -> DataFrame:
    """Fit once on ``train_pairs`` and build features for all ``splits``, tagging each row with ``data_split``.

    The label is null for unlabelled splits.
    """
    # A pair may belong to several splits. Compute its features once and track membership in one column
    # per split: 0 or 1 for the label, -1 if unlabelled, and null if the pair is not in that split.
    pairs = union_all(
        df.select(
            *PAIR_KEY,
            (F.col(LABEL).cast("int") if LABEL in df.columns else F.lit(-1)).alias(
                f"_in_{name}"
            ),
        )
        for name, df in splits.items()
    )
    fitted, behaviour = run_concurrently(
        pairs.sparkSession,
        [
            lambda: fit_features(evidence, train_pairs, feature_set),
            lambda: evidence.behaviour_of(pairs),
        ],
    )
    memberships = F.array(
        *(
            F.struct(F.lit(name).alias(SPLIT_COL), F.col(f"_in_{name}").alias(LABEL))
            for name in splits
        )
    )
    label = F.col(LABEL)
    return (
        fitted.finish(behaviour)
        .select("*", F.inline(memberships))
        .filter(label.isNotNull())
        .select(
            SPLIT_COL,
            *PAIR_KEY,
            F.when(label >= 0, label == 1).alias(LABEL),
            *feature_set.inputs,
        )
    )
