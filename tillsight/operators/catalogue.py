"""Price and customer demographic statistics by product, product type and brand.

Throughout this module, ``products`` is a product catalogue with a ``price_pence`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.statistics import ratio_or_zero, stddev_or_null, zscore
from tillsight.operators.frames import skew_aware_join
from tillsight.operators.totals import quantile, value_ranks
from tillsight.session import checkpoint_dataframe, get_shuffle_partitions


def compute_price_stats(products: DataFrame, group_col: str) -> DataFrame:
    """Compute ``mean_price`` and ``price_spread`` (standard deviation) per non-null value of ``group_col``."""
    return (
        products.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.avg("price_pence").alias("mean_price"),
            stddev_or_null("price_pence").alias("price_spread"),
        )
    )


def with_price_zscores(products: DataFrame) -> DataFrame:
    """Add the ``price_to_type`` and ``price_to_brand`` z-scores; null where the group's prices do not vary."""
    result = products
    for output_col, group_col in (
        ("price_to_type", "product_type"),
        ("price_to_brand", "brand"),
    ):
        result = (
            skew_aware_join(result, compute_price_stats(products, group_col), group_col)
            .withColumn(output_col, _price_zscore("price_pence"))
            .drop("mean_price", "price_spread")
        )
    return result


def with_gender_counts(
    products: DataFrame, purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each product's brand, type and price, with purchase counts for known-gender and female customers."""
    counts = (
        purchases.join(customers.select("customer_id", "is_female"), "customer_id")
        .groupBy("product_id")
        .agg(
            F.count("is_female").alias("known_purchases"),
            F.count_if("is_female").alias("female_purchases"),
        )
    )
    return (
        products.select("product_id", "brand", "product_type", "price_pence")
        .join(counts, "product_id", "left")
        .fillna(0, ["known_purchases", "female_purchases"])
    )


def brand_female_shares(products: DataFrame) -> DataFrame:
    """Compute each brand's female purchase share from ``with_gender_counts`` output; 0 for brands with no sales."""
    known_purchases = F.sum("known_purchases")
    female_share = ratio_or_zero(F.sum("female_purchases"), known_purchases)
    return (
        products.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            known_purchases.alias("known_purchases"),
            female_share.alias("brand_female_share"),
        )
    )


def compute_type_indexes(products: DataFrame) -> DataFrame:
    """Standardise mean price and female share across product types, using ``with_gender_counts`` output.

    Where undefined, the price index is null and the female index is 0.
    """
    type_stats = (
        products.filter(F.col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(
            F.avg("price_pence").alias("mean_price"),
            F.try_divide(F.sum("female_purchases"), F.sum("known_purchases")).alias(
                "female_share"
            ),
        )
    )
    price_index, female_index = _zscore_columns(
        type_stats, "mean_price", "female_share"
    )
    return type_stats.select(
        "product_type",
        price_index.alias("type_price_index"),
        F.coalesce(female_index, F.lit(0.0)).alias("type_female_index"),
    )


def type_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the type's price index and the mean price paid, per customer and purchased product type.

    ``purchases`` must be cleaned. The index, ``type_spend``, is the model feature.
    """
    type_stats = compute_price_stats(products, "product_type")
    (price_index,) = _zscore_columns(type_stats, "mean_price")
    price_indexes = type_stats.select(
        "product_type", F.coalesce(price_index, F.lit(0.0)).alias("type_spend")
    )
    mean_paid = (
        purchases.join(products.select("product_id", "product_type"), "product_id")
        .groupBy("customer_id", "product_type")
        .agg(F.avg("price_pence").alias("mean_paid_pence"))
    )
    return skew_aware_join(mean_paid, price_indexes, "product_type", "inner").select(
        "customer_id", "product_type", "type_spend", "mean_paid_pence"
    )


def compute_brand_type_stats(products: DataFrame) -> DataFrame:
    """Return one row for each non-null brand and each product type that it sells.

    Each row has the type's ``catalogue_share`` of the brand and the ``median_price_z`` of the brand's
    products within the type. Types whose prices do not vary have no z-score and are omitted.
    """
    group_cols = ["brand", "product_type"]
    group_stats = (
        value_ranks(
            products.filter(F.col("brand").isNotNull()),
            group_cols,
            "price_pence",
            gauge=products,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("size"),
            quantile("price_pence", 0.5).alias("median_price"),
        )
    )
    # The z-score is monotonic in price, so the z-score of the median is the median z-score.
    type_stats = compute_price_stats(products, "product_type")
    group_stats = skew_aware_join(group_stats, type_stats, "product_type").withColumn(
        "median_price_z", _price_zscore("median_price")
    )
    group_stats = checkpoint_dataframe(
        group_stats.select(*group_cols, "size", "median_price_z").dropna()
    )
    catalogue_share = (F.col("size") / F.col("brand_size")).alias("catalogue_share")
    brand_sizes = group_stats.groupBy("brand").agg(F.sum("size").alias("brand_size"))
    return skew_aware_join(group_stats, brand_sizes, "brand").select(
        *group_cols, catalogue_share, "median_price_z"
    )


def get_distinct_codes(products: DataFrame, code_col: str) -> DataFrame:
    """Return the distinct non-null values of ``code_col``."""
    return products.select(code_col).dropna().distinct()


def build_brand_type_grid(products: DataFrame) -> DataFrame:
    """Return ``compute_brand_type_stats`` for every brand and type combination, filling missing values with 0.

    The cross join is salted: brands are hashed into buckets and types are replicated to every bucket,
    so the work is distributed across tasks regardless of either side's cardinality.
    """
    num_buckets = get_shuffle_partitions(products.sparkSession)
    brands = get_distinct_codes(products, "brand").withColumn(
        "lot", F.pmod(F.hash("brand"), F.lit(num_buckets))
    )
    types = get_distinct_codes(products, "product_type").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    grid = (
        brands.repartition(num_buckets, "lot")
        .join(types.repartition(num_buckets, "lot"), "lot")
        .drop("lot")
    )
    return grid.join(compute_brand_type_stats(products), grid.columns, "left").fillna(
        0.0
    )


def _price_zscore(price_col: str) -> Column:
    return zscore(F.col(price_col), F.col("mean_price"), F.col("price_spread"))


def _zscore_columns(df: DataFrame, *col_names: str) -> list[Column]:
    """Return z-score expressions for the given columns, computed over all rows of ``df``."""
    moments = [
        F.struct(F.avg(name).alias("mean"), stddev_or_null(name).alias("spread")).alias(
            name
        )
        for name in col_names
    ]
    global_stats = df.agg(F.struct(*moments)).scalar()
    return [
        zscore(F.col(name), global_stats[name]["mean"], global_stats[name]["spread"])
        for name in col_names
    ]
