"""Jobs that profile the raw tables. Each returns the data for an exploratory chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, NO_DISCOUNT, PAIR_KEY, UNKNOWN
from tillsight.functions.encoding import bucketize, text_or_default
from tillsight.functions.statistics import share_of_group_total
from tillsight.models.datasets import get_or_build_training_features
from tillsight.operators import engagement, items, profiling, segments, timeseries
from tillsight.operators.cleaning import fill_listing_times
from tillsight.operators.correlations import (
    correlations_with_target,
    pairwise_correlations,
)
from tillsight.operators.features import IMPROVED
from tillsight.operators.frames import union_with_tag, union_all
from tillsight.operators.profiling import share_where
from tillsight.session import run_concurrently
from tillsight.sources.shop import INTERACTIONS, Shop
from tillsight.sources.store import Workspace

MILLENNIAL_YEARS = (1980, 1999)
# Birth years outside this half-open range are implausible.
BIRTH_BAND_EDGES = (1910, 2010)
BRAND_SIZE_CUTOFFS = (10, 100, 250)
# Prices in pounds at which the density is estimated.
PRICE_POINTS = (*range(100), *range(100, 600, 10))

_ENTITY_ID_COLUMNS = {"product": "product_id", "customer": "customer_id"}


def exploration_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the raw tables. Writes them and the zero-priced products to the workspace."""
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    row_count = F.count("*")
    is_free = F.col("price") == 0
    aggregates = {
        "customers": {
            "customers": row_count,
            "female_share": share_where(F.col("is_female")),
            "premier_share": share_where(F.col("is_premier")),
            "millennial_share": share_where(
                F.col("year_of_birth").between(*MILLENNIAL_YEARS)
            ),
            "no_country_share": share_where(
                text_or_default(F.col("country"), "") == ""
            ),
        },
        "products": {
            "products": row_count,
            "on_sale_share": share_where(F.col("on_sale")),
            "free_products": F.count_if(is_free),
        },
        "purchases": {
            "purchases": row_count,
            "no_discount_share": share_where(
                _discount_type_or_default() == NO_DISCOUNT
            ),
        },
        "product_views": {
            "views": row_count,
            "viewers": F.count_distinct("customer_id"),
            "viewed_products": F.count_distinct("product_id"),
        },
        "labels_training": {
            "training_pairs": row_count,
            "training_customers": F.count_distinct("customer_id"),
            "training_products": F.count_distinct("product_id"),
            "purchased_share": share_where(F.col(LABEL)),
        },
    }
    stats = union_all(
        profiling.compute_summary_stats(shop.table(name), exprs)
        for name, exprs in aggregates.items()
    )
    report, _ = run_concurrently(
        spark,
        [
            lambda: workspace.table("figures").write(stats),
            lambda: workspace.table("free_products").write(
                shop.products.filter(is_free)
            ),
        ],
    )
    return report


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training pairs per label, with percentages rounded to two decimal places."""
    counts = (
        Shop.open(spark, data_dir)
        .labels_training.groupBy(LABEL)
        .agg(F.count("*").alias("pair_count"))
    )
    return counts.withColumn(
        "pair_percent", F.round(100 * share_of_group_total("pair_count"), 2)
    )


def attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender, membership and birth year, and products by sale flag."""
    shop = Shop.open(spark, data_dir)
    attributes = {
        name: F.col(name) for name in ("is_female", "is_premier", "year_of_birth")
    }
    attributes["birth_band"] = bucketize(F.col("year_of_birth"), BIRTH_BAND_EDGES)
    customer_counts = profiling.value_counts(shop.customers, attributes)
    return customer_counts.union(
        profiling.value_counts(shop.products, {"on_sale": F.col("on_sale")})
    )


def top_categories_with_other(
    spark: SparkSession, data_dir: str, places: int = profiling.TOP_CATEGORIES
) -> DataFrame:
    """Return the most frequent countries, discounts, brands and product types, grouping the rest of each as "Other"."""
    shop = Shop.open(spark, data_dir)
    dimensions = {
        "country": (shop.customers, text_or_default(F.col("country"), UNKNOWN)),
        "discount_type": (shop.purchases, _discount_type_or_default()),
        "brand": (shop.products, F.col("brand")),
        "product_type": (shop.products, F.col("product_type")),
    }
    return union_with_tag(
        {
            name: profiling.top_with_other(*source, places)
            for name, source in dimensions.items()
        },
        "dimension",
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per calendar day, with weekdays and weekends as separate series."""
    daily_counts = timeseries.daily_counts(
        Shop.open(spark, data_dir).purchases, "purchased_at"
    )
    return timeseries.with_weekend_split(daily_counts).toDF(
        "sale_day", "purchase_count", "workday_count", "weekend_count"
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by day of week, as raw totals and mean within-week z-scores."""
    daily_counts = timeseries.daily_counts(
        Shop.open(spark, data_dir).purchases, "purchased_at"
    )
    return timeseries.weekly_pattern(daily_counts).withColumnRenamed(
        "event_count", "purchase_count"
    )


def daily_top_discounts(
    spark: SparkSession, data_dir: str, places: int = profiling.TOP_CATEGORIES
) -> DataFrame:
    """Count daily purchases for the most frequent discount types."""
    daily_counts = timeseries.daily_top_categories(
        Shop.open(spark, data_dir).purchases,
        "purchased_at",
        _discount_type_or_default(),
        places,
    )
    return daily_counts.toDF("sale_day", "discount_type", "place", "purchase_count")


def discount_lifetimes(
    spark: SparkSession, data_dir: str, percent: int = 90
) -> DataFrame:
    """Return each discount's first and last usage dates, and the date its cumulative usage reached ``percent``.

    A large ``tail_days`` after that date indicates a code that is still accepted well after its campaign.
    """
    purchases = Shop.open(spark, data_dir).purchases
    discounted_purchases = purchases.filter(_discount_type_or_default() != NO_DISCOUNT)
    lifetimes = timeseries.compute_lifetimes(
        discounted_purchases, "purchased_at", "discount_type", percent
    )
    return lifetimes.withColumnRenamed("event_count", "purchase_count")


def repeat_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of purchases where a customer buys the same product, product type or brand again.

    The lower the repeat rate at an item level, the less predictive customer affinity is at that level.
    """
    shop = Shop.open(spark, data_dir)
    return items.repeat_purchase_shares(shop.purchases, shop.products)


def basket_size_distribution(
    spark: SparkSession, data_dir: str, largest: int = 10
) -> DataFrame:
    """Compute the distribution of basket sizes, capping sizes at ``largest + 1``."""
    purchases = Shop.open(spark, data_dir).purchases
    distribution = profiling.group_size_distribution(
        purchases, ["customer_id", "purchased_at"], cap=largest + 1
    )
    return distribution.toDF("basket_size", "basket_count", "basket_share")


def brand_size_thresholds(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = BRAND_SIZE_CUTOFFS
) -> DataFrame:
    """Compute the count and share of brands that meet each minimum product count in ``sizes``."""
    brand_counts = profiling.count_groups_by_min_size(
        Shop.open(spark, data_dir).products, "brand", sizes
    )
    return brand_counts.toDF("min_products", "brand_count", "brand_share")


def rolling_product_additions(
    spark: SparkSession, data_dir: str, days: int = 30, brand: str | None = None
) -> DataFrame:
    """Count new listings per day and over the trailing ``days``, overall and for ``brand`` (default: the largest)."""
    products = Shop.open(spark, data_dir).products
    if brand is None:
        series_name = "largest_brand"
        target_brand = (
            profiling.most_frequent_values(products, F.col("brand"), 1)
            .select("value")
            .scalar()
        )
    else:
        series_name = "chosen_brand"
        target_brand = F.lit(brand)
    series = F.when(
        F.col("brand") == target_brand, F.lit(["all", series_name])
    ).otherwise(F.lit(["all"]))
    listings = (
        fill_listing_times(products)
        .withColumn("series", series)
        .withColumn("series", F.explode("series"))
    )
    return timeseries.daily_counts(listings, "date_on_site", ["series"]).select(
        "series",
        F.col("day").alias("listing_day"),
        F.col("event_count").alias("added"),
        timeseries.trailing_sum(days, ["series"]).alias(f"added_{days}_days"),
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for product prices and view interaction counts."""
    shop = Shop.open(spark, data_dir)
    return profiling.describe_tables(
        shop.products.select("price"), shop.views.select(*INTERACTIONS)
    )


def price_density(
    spark: SparkSession, data_dir: str, points: Sequence[int] = PRICE_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of catalogue prices."""
    return profiling.kernel_density(
        Shop.open(spark, data_dir).products, "price", points
    ).toDF("price_point", "density")


def most_active(spark: SparkSession, data_dir: str, places: int = 1_000) -> DataFrame:
    """Return the top products and customers by view count."""
    views = Shop.open(spark, data_dir).views
    top_entities = {
        kind: profiling.most_frequent_values(views, F.col(key), places)
        for kind, key in _ENTITY_ID_COLUMNS.items()
    }
    return union_with_tag(top_entities, "kind").toDF(
        "entity_kind", "place", "entity_id", "view_count"
    )


def activity_curve(spark: SparkSession, data_dir: str, step: int = 1_000) -> DataFrame:
    """Rank products and customers by view count and sample every ``step``-th row of each ranking."""
    curve = profiling.every_nth_by_frequency(
        Shop.open(spark, data_dir).views, _ENTITY_ID_COLUMNS, step
    )
    return curve.toDF("entity_kind", "place", "entity_id", "view_count")


def interaction_distribution(
    spark: SparkSession, data_dir: str, cap: int = 5
) -> DataFrame:
    """Compute the distribution of per-view counts for each interaction type."""
    distribution = profiling.capped_distribution(
        Shop.open(spark, data_dir).views, INTERACTIONS, cap
    )
    return distribution.toDF("interaction", "capped_value", "view_count", "view_share")


def repeat_view_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of view counts per customer-product pair."""
    distribution = profiling.group_size_distribution(
        Shop.open(spark, data_dir).views, PAIR_KEY
    )
    return distribution.toDF("view_count", "pair_count", "pair_share")


def view_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the view count distributions of purchased and non-purchased training pairs."""
    shop = Shop.open(spark, data_dir)
    return engagement.view_shares_by_label(shop.views, shop.labels_training)


def conversion_by_view_count(
    spark: SparkSession, data_dir: str, cap: int = engagement.CONVERSION_CAP
) -> DataFrame:
    """Compute the conversion rate by view count."""
    shop = Shop.open(spark, data_dir)
    return engagement.conversion_by_views(shop.views, shop.labels_training, cap)


def views_per_customer_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of views per customer by gender."""
    shop = Shop.open(spark, data_dir)
    return segments.views_per_customer(shop.views, shop.customers, "is_female")


def purchase_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of distinct product types and brands purchased per customer, by gender and birth year."""
    shop = Shop.open(spark, data_dir)
    return segments.segment_variety(shop.purchases, shop.customers, shop.products)


def feature_correlations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among all features and the label on the training set."""
    train_df = get_or_build_training_features(
        Shop.open(spark, data_dir), Workspace(spark, work_dir)
    )
    return pairwise_correlations(train_df, [LABEL, *IMPROVED.inputs])


def label_correlations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each feature's correlation with the purchase label."""
    train_df = get_or_build_training_features(
        Shop.open(spark, data_dir), Workspace(spark, work_dir)
    )
    return correlations_with_target(train_df, LABEL, IMPROVED.inputs)


def _discount_type_or_default():
    return text_or_default(F.col("discount_type"), NO_DISCOUNT)
