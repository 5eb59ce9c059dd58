"""View and purchase aggregations at three item levels: product, product type and brand.

An item is identified by ``item_level`` and ``item_key``. A product that is missing from the catalogue,
or whose type or brand is null, is counted only at the levels where its key is non-null.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import PAIR_KEY
from tillsight.functions.statistics import log_popularity
from tillsight.operators.cleaning import get_history_purchases
from tillsight.operators.frames import row_count, union_all
from tillsight.operators.totals import (
    WindowTotal,
    make_sum_combiner,
    with_window_totals,
)

# The catalogue column that identifies an item at each level.
ITEM_LEVELS = {"product": "product_id", "type": "product_type", "brand": "brand"}
ITEM_COLS = ["item_level", "item_key"]

# Sketches keep 2 ** 13 hashes: exact up to that many customers, about 1.1% standard error beyond.
_SKETCH_BITS = 13


def with_catalogue(df: DataFrame, products: DataFrame, *extra_cols: str) -> DataFrame:
    """Add each product's type, brand and ``extra_cols``; they are null for unknown products."""
    return df.join(
        products.select("product_id", "product_type", "brand", *extra_cols),
        "product_id",
        "left",
    )


def with_catalogue_salted(
    df: DataFrame, products: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Salted ``with_catalogue`` for streams, which cannot rely on adaptive query execution to handle skew.

    ``is_hot_key`` must match a bounded number of product ids. Their attributes are broadcast, and their
    rows are given salted keys for the join with the full catalogue.
    """
    attributes = F.struct("product_type", "brand")
    hot_products = F.broadcast(
        products.filter(is_hot_key).select("product_id", attributes.alias("_hot_codes"))
    )
    join_key = F.when(
        is_hot_key, F.xxhash64(F.spark_partition_id(), "customer_id")
    ).otherwise(F.col("product_id"))
    return (
        df.withColumn("_route", join_key)
        .join(
            products.select(
                F.col("product_id").alias("_route"), attributes.alias("_codes")
            ),
            "_route",
            "left",
        )
        .join(hot_products, "product_id", "left")
        .withColumn(
            "_codes", F.when(is_hot_key, F.col("_hot_codes")).otherwise(F.col("_codes"))
        )
        .select(*df.columns, "_codes.*")
    )


def explode_item_levels(
    df: DataFrame, levels: Sequence[str] = tuple(ITEM_LEVELS)
) -> DataFrame:
    """Explode each row from ``with_catalogue`` into one row per item level with a non-null key."""
    item_structs = [
        F.struct(
            F.lit(level).alias("item_level"),
            F.col(ITEM_LEVELS[level]).cast("string").alias("item_key"),
        )
        for level in levels
    ]
    return df.select("*", F.inline(F.array(*item_structs))).filter(
        F.col("item_key").isNotNull()
    )


def count_by_pair(events: DataFrame, count_col: str) -> DataFrame:
    """Count rows per customer and product."""
    return events.groupBy(*PAIR_KEY).agg(F.count("*").alias(count_col))


def item_view_counts(views: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``view_count`` per customer and item. Types and brands are rolled up from the pair counts."""
    pair_counts = count_by_pair(views, "view_count")
    rollup_counts = (
        explode_item_levels(with_catalogue(pair_counts, products), ["type", "brand"])
        .groupBy("customer_id", *ITEM_COLS)
        .agg(F.sum("view_count").alias("view_count"))
    )
    return (
        explode_item_levels(pair_counts, ["product"])
        .select(*rollup_counts.columns)
        .union(rollup_counts)
    )


def item_buyers(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact distinct count of ``buyers`` for each purchased item."""
    item_purchases = explode_item_levels(
        with_catalogue(purchases.select(*PAIR_KEY), products)
    )
    return item_purchases.groupBy(*ITEM_COLS).agg(
        F.count_distinct("customer_id").alias("buyers")
    )


def with_log_popularity(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``log_popularity``, computed from ``buyers`` relative to the total number of customers."""
    return items.withColumn(
        "log_popularity", log_popularity(F.col("buyers"), row_count(customers))
    )


def purchase_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return three purchase counts per customer that are additive across batches; see ``on_sale_share``."""
    return (
        with_catalogue(purchases, products, "on_sale")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_purchases"),
            F.count_if("on_sale").alias("on_sale_purchases"),
            F.count("on_sale").alias("flagged_purchases"),
        )
    )


def on_sale_share() -> Column:
    """Return the share of purchases whose product is currently on sale, ignoring null ``on_sale`` flags."""
    return F.try_divide("on_sale_purchases", "flagged_purchases")


def compute_item_affinity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``purchase_count`` per customer and purchased item, and its share of the customer's total."""
    purchase_units = purchases.select(*PAIR_KEY, F.lit(1).alias("units"))
    units_with_totals = with_window_totals(
        with_catalogue(purchase_units, products),
        ["customer_id"],
        [F.col("product_id")],
        [WindowTotal("total_purchases", F.col("units"))],
        combine=make_sum_combiner("units"),
        gauge=purchase_units,
    )
    return (
        explode_item_levels(units_with_totals)
        .groupBy("customer_id", *ITEM_COLS)
        .agg(
            F.sum("units").alias("purchase_count"),
            (F.sum("units") / F.max("total_purchases")).alias("affinity"),
        )
    )


def repeat_purchase_shares(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and share of repeat purchases (same customer and item) per item level."""
    repeat_count = F.count("*") - F.count_distinct("customer_id", "item_key")
    return (
        explode_item_levels(with_catalogue(purchases.select(*PAIR_KEY), products))
        .groupBy("item_level")
        .agg(F.count("*").alias("purchase_count"), repeat_count.alias("repeat_count"))
        .withColumn("repeat_share", F.col("repeat_count") / F.col("purchase_count"))
    )


def estimate_audience(
    views: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the number of distinct ``viewers`` and ``buyers`` of each item.

    Events are reduced to one theta sketch per product before any shuffle, and type and brand sketches
    are unions of those. Unlike HyperLogLog sketches, they do not depend on row order.
    """
    events = union_all(
        [
            views.select("product_id", F.col("customer_id").alias("viewers")),
            purchases.select("product_id", F.col("customer_id").alias("buyers")),
        ]
    )
    audience_cols = ["viewers", "buyers"]
    sketches = events.groupBy("product_id").agg(
        *(F.theta_sketch_agg(name, _SKETCH_BITS).alias(name) for name in audience_cols)
    )
    return (
        explode_item_levels(with_catalogue(sketches, products))
        .groupBy(*ITEM_COLS)
        .agg(
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in audience_cols
            )
        )
    )


def brand_buyers_by_day(
    purchases: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each brand's cumulative distinct ``buyers`` at the start of each ``as_of_day`` in the inclusive range.

    A customer is counted once per brand, on the day after their first purchase, so a running
    sum of new buyers replaces a distinct count per day.
    """
    product_brands = products.filter(F.col("brand").isNotNull()).select(
        "product_id", "brand"
    )
    effective_date = F.greatest(
        F.date_add(F.min("purchased_at").cast("date"), 1), F.lit(start_date)
    )
    new_buyers = (
        get_history_purchases(purchases, end_date)
        .join(product_brands, "product_id")
        .groupBy("brand", "customer_id")
        .agg(effective_date.alias("as_of_day"))
        .select("brand", "as_of_day", F.lit(1).alias("newcomers"))
    )
    dates = F.explode(
        F.sequence(F.lit(start_date), F.lit(end_date), F.lit(timedelta(days=1)))
    )
    date_spine = (
        product_brands.select("brand").distinct().select("brand", dates, F.lit(0))
    )
    daily_new_buyers = make_sum_combiner("newcomers")(new_buyers.union(date_spine))
    running_window = Window.partitionBy("brand").orderBy("as_of_day")
    return daily_new_buyers.select(
        "brand", "as_of_day", F.sum("newcomers").over(running_window).alias("buyers")
    )
