"""View count distributions and conversion rates for customer-product pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY
from tillsight.functions.statistics import share_of_group_total
from tillsight.operators.frames import union_all

CONVERSION_CAP = 10


def view_shares_by_label(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the distribution of view counts separately for purchased and non-purchased pairs."""
    counts = (
        _join_view_counts_to_labels(views, labels)
        .groupBy("view_count")
        .agg(
            F.count_if(LABEL).alias("bought"),
            F.count_if(~F.col(LABEL)).alias("unbought"),
        )
    )
    shares = [
        share_of_group_total(name).alias(f"{name}_share")
        for name in ("bought", "unbought")
    ]
    return counts.select("view_count", *shares).fillna(0.0)


def conversion_by_views(
    views: DataFrame, labels: DataFrame, cap: int = CONVERSION_CAP
) -> DataFrame:
    """Compute the purchase rate by view count. Pairs with ``cap`` or more views share one bucket."""
    return (
        _join_view_counts_to_labels(views, labels)
        .groupBy(F.least("view_count", F.lit(cap)).cast("int").alias("capped_views"))
        .agg(
            F.count("*").alias("pair_count"), F.count_if(LABEL).alias("positive_count")
        )
        .withColumn("purchase_rate", F.col("positive_count") / F.col("pair_count"))
    )


def _join_view_counts_to_labels(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Count views per pair and inner join the labels, using a union and one aggregation to avoid a sort."""
    return (
        union_all([views.select(*PAIR_KEY), labels.select(*PAIR_KEY, LABEL)])
        .groupBy(*PAIR_KEY)
        .agg(F.count_if(F.isnull(LABEL)).alias("view_count"), F.max(LABEL).alias(LABEL))
        .filter((F.col("view_count") > 0) & F.isnotnull(LABEL))
    )
