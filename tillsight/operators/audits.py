"""Data quality and referential integrity checks across tables."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CUTOFF, MISSING_DATE_MARKER, PAIR_KEY
from tillsight.operators.cleaning import get_outcome_purchases
from tillsight.operators.frames import union_all
from tillsight.operators.items import count_by_pair


def count_rows_by_key(
    tables: Mapping[str, DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table.

    All missing-key and overlap checks can then be derived from a single pre-aggregated shuffle.
    """
    tagged = union_all(
        df.select(*key_cols, F.lit(i).alias("table_no"))
        for i, df in enumerate(tables.values())
    )
    return tagged.groupBy(*key_cols).agg(
        *(
            F.count_if(F.col("table_no") == i).alias(name)
            for i, name in enumerate(tables)
        )
    )


def missing_keys(
    key_counts: DataFrame,
    key_cols: Sequence[str],
    relationships: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return the source keys missing from the target, with row counts, for each (source, target) relationship."""
    checks = [
        F.struct(
            *_table_name_columns(source, target),
            F.when(_is_missing(source, target), F.col(source)).alias("row_count"),
        )
        for source, target in relationships
    ]
    return key_counts.select(*key_cols, F.inline(F.array(*checks))).filter(
        F.col("row_count").isNotNull()
    )


def summarise_referential_integrity(
    key_counts: DataFrame, relationships: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count distinct source keys, keys missing from the target and orphaned rows for each relationship."""
    checks = [
        F.struct(
            *_table_name_columns(source, target),
            F.count_if(F.col(source) > 0).alias("source_keys"),
            F.count_if(_is_missing(source, target)).alias("missing_keys"),
            F.coalesce(
                F.sum(F.when(_is_missing(source, target), F.col(source))), F.lit(0)
            ).alias("missing_rows"),
        )
        for source, target in relationships
    ]
    return key_counts.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def get_shared_keys(key_counts: DataFrame, left: str, right: str) -> DataFrame:
    return key_counts.filter(_is_shared(left, right)).drop(left, right)


def count_key_overlap(
    key_counts: DataFrame, left: str, right: str, suffix: str
) -> DataFrame:
    """Return one row of distinct key counts: ``<table>_<suffix>`` for each table and ``shared_<suffix>`` for both."""
    return key_counts.agg(
        F.count_if(F.col(left) > 0).alias(f"{left}_{suffix}"),
        F.count_if(F.col(right) > 0).alias(f"{right}_{suffix}"),
        F.count_if(_is_shared(left, right)).alias(f"shared_{suffix}"),
    )


def leaked_purchases(
    purchases: DataFrame, pairs: DataFrame, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Return the purchases that leak the label of any of the distinct ``pairs``."""
    return get_outcome_purchases(purchases, cutoff).join(pairs, PAIR_KEY, "left_semi")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column, with the total ``row_count`` and the column's ``null_count``."""
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in df.columns]
    return (
        df.agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select("column_name", "row_count", "null_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the ``count_nulls`` statistics plus each column's exact ``distinct_count``, excluding nulls."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def left_join_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Left join distinct ``pairs`` to their ``events``.

    Spark can split a skewed key only on the left side of a left join, and here the skew is on the right.
    Instead, use an inner join, which can be split on either side, and union it with the unmatched pairs.
    """
    unmatched = pairs.join(events.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti")
    return union_all([pairs.join(events, PAIR_KEY), unmatched])


def denormalise(
    labels: DataFrame, customers: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Join labels to raw customers, products and purchases; ``pair_rows`` records the join fan-out."""
    labels_with_counts = labels.join(
        count_by_pair(purchases, "pair_rows"), PAIR_KEY, "left"
    ).fillna({"pair_rows": 1})
    joined = (
        left_join_events(labels_with_counts, purchases)
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
    )
    output_cols = dict.fromkeys(
        name for df in (labels, customers, products, purchases) for name in df.columns
    )
    return joined.select(*output_cols, "pair_rows")


def get_undated_products(products: DataFrame) -> DataFrame:
    """Return the raw products whose listing date contains the missing-date marker."""
    return products.filter(F.col("date_on_site").contains(MISSING_DATE_MARKER))


def get_product_purchases(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return all purchases of the given products, with brand and product type."""
    return products.select("product_id", "brand", "product_type").join(
        purchases, "product_id"
    )


def get_first_views(products: DataFrame, views: DataFrame) -> DataFrame:
    """Return the first view timestamp of each given product, omitting products with no views."""
    first_views = views.groupBy("product_id").agg(
        F.min("viewed_at").alias("first_viewed_at")
    )
    return products.select("product_id").join(first_views, "product_id")


def _table_name_columns(source: str, target: str) -> list[Column]:
    return [F.lit(source).alias("source_table"), F.lit(target).alias("target_table")]


def _is_missing(source: str, target: str) -> Column:
    return (F.col(source) > 0) & (F.col(target) == 0)


def _is_shared(left: str, right: str) -> Column:
    return (F.col(left) > 0) & (F.col(right) > 0)
