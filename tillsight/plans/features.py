"""Feature engineering jobs for individual feature groups and full persisted feature tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import AS_OF, CUTOFF, LABEL, PAIR_KEY, VIEW_KEY
from tillsight.models.datasets import (
    FoldStore,
    select_split,
    get_or_build_features,
    get_or_build_view_examples,
)
from tillsight.operators import catalogue, items
from tillsight.operators.cleaning import (
    clean_purchases,
    get_history_purchases,
    convert_price_to_pence,
)
from tillsight.operators.customers import build_customer_profiles
from tillsight.operators.embedding import embed_brands
from tillsight.operators.features import (
    IMPROVED,
    INITIAL,
    POPULARITY_COLS,
    SPLIT_COL,
    VIEW_COUNT_COLS,
)
from tillsight.operators.folds import FOLD_COUNT
from tillsight.operators.frames import semi_join, union_with_tag
from tillsight.operators.outcomes import with_outcome
from tillsight.operators.scaling import Scaling
from tillsight.operators.timelines import features_as_of_views
from tillsight.session import checkpoint_dataframe
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

_OUTCOME_DATE_RANGE = (CUTOFF.date(), AS_OF.date() - timedelta(days=1))


def build_initial_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | datetime = CUTOFF,
    as_of: date | datetime = AS_OF,
) -> DataFrame:
    """Build the 29 initial features for training and prediction pairs, fitted on training customers."""
    return get_or_build_features(
        Shop.open(spark, data_dir),
        Workspace(spark, work_dir),
        INITIAL,
        cutoff=cutoff,
        as_of=as_of,
    )


def build_improved_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | datetime = CUTOFF,
    as_of: date | datetime = AS_OF,
) -> DataFrame:
    """Build the final model's 32 features, adding price, gender and brand similarity to the initial set."""
    return get_or_build_features(
        Shop.open(spark, data_dir),
        Workspace(spark, work_dir),
        IMPROVED,
        cutoff=cutoff,
        as_of=as_of,
    )


def build_fold_datasets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Refit and write the improved features for each fold, and return the fold-dependent features."""
    fold_store = FoldStore(
        Shop.open(spark, data_dir), Workspace(spark, work_dir), fold_count
    )
    return union_with_tag(fold_store.datasets(IMPROVED), "fold").select(
        "fold", *PAIR_KEY, SPLIT_COL, LABEL, "year_of_birth", *POPULARITY_COLS
    )


def standardise_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise the initial features, saving the training means and standard deviations for reuse on new data."""
    workspace = Workspace(spark, work_dir)
    features = get_or_build_features(Shop.open(spark, data_dir), workspace, INITIAL)
    scaler = Scaling.fit(select_split(features, "train"), INITIAL.inputs)
    workspace.table("scaling").write(scaler.to_frame(spark).coalesce(1))
    return scaler.apply(features)


def labelled_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics for every labelled customer, imputing missing values from training customers only."""
    shop = Shop.open(spark, data_dir)
    return build_customer_profiles(
        shop.customers, shop.labels_training, shop.labels_predict
    )


def derive_outcome_labels(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Derive ground-truth labels for the prediction pairs from purchases in the outcome period."""
    shop = Shop.open(spark, data_dir)
    return with_outcome(shop.labels_predict.select(*PAIR_KEY), shop.purchases, cutoff)


def item_popularity(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Count the training customers who bought each product, type and brand, and compute their log share."""
    shop = Shop.open(spark, data_dir)
    history = semi_join(
        get_history_purchases(shop.purchases, cutoff),
        shop.labels_training,
        "customer_id",
    )
    return items.with_log_popularity(
        items.item_buyers(history, shop.products), shop.customers
    )


def customer_totals(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Return each customer's historical purchase count and the share for products currently on sale."""
    shop = Shop.open(spark, data_dir)
    totals = items.purchase_totals(
        get_history_purchases(shop.purchases, cutoff), shop.products
    )
    return totals.select(
        "customer_id", "total_purchases", items.on_sale_share().alias("on_sale_share")
    )


def customer_affinity(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Compute the share of each customer's historical purchases by product, type and brand."""
    shop = Shop.open(spark, data_dir)
    return items.compute_item_affinity(
        get_history_purchases(shop.purchases, cutoff), shop.products
    )


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's views by product, type and brand."""
    shop = Shop.open(spark, data_dir)
    return items.item_view_counts(shop.views, shop.products)


def product_price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price z-score within its type and within its brand."""
    products = convert_price_to_pence(Shop.open(spark, data_dir).products)
    return catalogue.with_price_zscores(products).select(
        "product_id", "price_to_type", "price_to_brand"
    )


def brand_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the brand's catalogue and the median price z-score per brand and product type."""
    return catalogue.build_brand_type_grid(
        convert_price_to_pence(Shop.open(spark, data_dir).products)
    )


def brand_female_share(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Compute the share of each brand's historical purchases made by female customers."""
    return catalogue.brand_female_shares(
        _get_products_with_gender_counts(Shop.open(spark, data_dir), cutoff)
    )


def brand_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-dimensional brand embeddings that capture similarity in product range and price."""
    return embed_brands(convert_price_to_pence(Shop.open(spark, data_dir).products))


def type_indexes(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Compute each product type's mean price and female purchase share, standardised across types."""
    return catalogue.compute_type_indexes(
        checkpoint_dataframe(
            _get_products_with_gender_counts(Shop.open(spark, data_dir), cutoff)
        )
    )


def customer_type_spend(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Compute each customer's spend level for every product type they have purchased."""
    shop = Shop.open(spark, data_dir)
    return catalogue.type_spend(
        clean_purchases(get_history_purchases(shop.purchases, cutoff)),
        convert_price_to_pence(shop.products),
    )


def approx_item_audience(
    spark: SparkSession, data_dir: str, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Compute approximate distinct viewer and buyer counts for each product, type and brand."""
    shop = Shop.open(spark, data_dir)
    return items.estimate_audience(
        shop.views, get_history_purchases(shop.purchases, cutoff), shop.products
    )


def features_at_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer counts and affinities for each view, without leaking future data."""
    shop = Shop.open(spark, data_dir)
    return features_as_of_views(shop.views, shop.purchases, shop.products).drop(
        "on_sale_share"
    )


def build_view_examples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one labelled example with all 32 features per view of a training pair; return the time-varying features.

    The label marks whether the pair was purchased at or after the view. No feature uses data from after the view.
    """
    purchase_feature_cols = (
        "total_purchases",
        "type_affinity",
        "brand_affinity",
        "on_sale_share",
        "type_spend",
    )
    examples = get_or_build_view_examples(
        Shop.open(spark, data_dir), Workspace(spark, work_dir)
    )
    return examples.select(
        *VIEW_KEY,
        LABEL,
        *VIEW_COUNT_COLS,
        *purchase_feature_cols,
        *POPULARITY_COLS,
        "days_on_site"
    )


def daily_brand_popularity(
    spark: SparkSession,
    data_dir: str,
    first_day: date = _OUTCOME_DATE_RANGE[0],
    last_day: date = _OUTCOME_DATE_RANGE[1],
) -> DataFrame:
    """Compute brand popularity as of the start of each day in the range (the outcome month by default)."""
    shop = Shop.open(spark, data_dir)
    buyer_counts = items.brand_buyers_by_day(
        shop.purchases, shop.products, first_day, last_day
    )
    return items.with_log_popularity(buyer_counts, shop.customers)


def _get_products_with_gender_counts(shop: Shop, cutoff: date | datetime) -> DataFrame:
    history = get_history_purchases(shop.purchases, cutoff)
    return catalogue.with_gender_counts(
        convert_price_to_pence(shop.products), history, shop.customers
    )
