"""Model performance and behaviour metrics by customer segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, UNKNOWN
from tillsight.functions.encoding import collapse_categories, gender, text_or_default
from tillsight.operators.customers import fill_birth_year, with_account
from tillsight.operators.metrics import average_precision
from tillsight.operators.ranking import TOP_K, buyer_hits

# A hit rate is reportable only above these buyer counts and within this birth year range.
MIN_COUNTRY_BUYERS = 500
MIN_YEAR_BUYERS = 20
PLAUSIBLE_YEARS = (1910, 2010)

# The birth year range with enough customers to compare purchase variety.
VARIETY_YEARS = (1960, 2000)

SEGMENT_COLS = ["segment", "segment_value"]


def explode_segments(df: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per segment with a non-null value."""
    entries = [
        F.struct(
            F.lit(name).alias("segment"), value.cast("string").alias("segment_value")
        )
        for name, value in segments.items()
    ]
    return df.select("*", F.inline(F.array(*entries))).filter(
        F.col("segment_value").isNotNull()
    )


def segment_hit_rates(
    scored_df: DataFrame,
    customers: DataFrame,
    group_cols: Sequence[str],
    top_k: int = TOP_K,
) -> DataFrame:
    """Compute the hit rate of buyers with an account, by gender, country and birth year."""
    segments = {
        "gender": gender(F.col("is_female")),
        "country": text_or_default(F.col("country"), UNKNOWN),
        "birth_year": F.col("year_of_birth"),
    }
    segment = F.col("segment")
    buyer_count = F.col("buyers")
    is_plausible_year = F.col("segment_value").try_cast("int").between(*PLAUSIBLE_YEARS)
    is_reportable = (
        F.when(segment == "country", buyer_count > MIN_COUNTRY_BUYERS)
        .when(
            segment == "birth_year", is_plausible_year & (buyer_count > MIN_YEAR_BUYERS)
        )
        .otherwise(True)
    )
    return (
        explode_segments(
            buyer_hits(scored_df, group_cols, top_k).join(customers, "customer_id"),
            segments,
        )
        .groupBy(*group_cols, *SEGMENT_COLS)
        .agg(
            F.count("*").alias("buyers"),
            F.avg(F.col("hit").cast("int")).alias("hit_rate"),
        )
        .withColumn("reportable", is_reportable)
    )


def segment_precision(
    scored_df: DataFrame,
    customers: DataFrame,
    group_cols: Sequence[str],
    countries: Sequence[str],
    median_year: int | None,
) -> DataFrame:
    """Compute mean average precision by gender, country and birth year, as encoded for the model.

    Missing values are imputed as in the features, so customers without an account are included.
    """
    segments = {
        "gender": F.coalesce(gender(F.col("is_female")), F.lit("unknown")),
        "country": collapse_categories(
            text_or_default(F.col("country"), UNKNOWN), countries
        ),
        "birth_year": F.coalesce(
            fill_birth_year(median_year).cast("string"), F.lit("unknown")
        ),
    }
    buyers = average_precision(scored_df, [*group_cols, "customer_id"]).filter(
        F.col("positive_count") > 0
    )
    return (
        explode_segments(with_account(buyers, customers), segments)
        .groupBy(*group_cols, *SEGMENT_COLS)
        .agg(F.count("*").alias("buyers"), F.avg("avg_precision").alias("mean_ap"))
    )


def mean_scores(
    scored_df: DataFrame, customers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean score by new-customer flag and purchase label, along with the overall mean."""
    score_stats = (
        with_account(scored_df, customers.select("customer_id"))
        .groupBy(*group_cols, "new_customer", F.col(LABEL).alias("bought"))
        .agg(F.count("*").alias("pair_count"), F.avg("score").alias("mean_score"))
    )
    window = Window.partitionBy(*group_cols)
    overall_mean = F.sum(F.col("pair_count") * F.col("mean_score")).over(
        window
    ) / F.sum("pair_count").over(window)
    return score_stats.withColumn("overall_mean_score", overall_mean)


def views_per_customer(
    views: DataFrame, customers: DataFrame, attribute_col: str
) -> DataFrame:
    """Compute the mean number of views per viewing customer, for each non-null value of ``attribute_col``."""
    return (
        views.groupBy("customer_id")
        .agg(F.count("*").alias("views"))
        .join(customers.filter(F.col(attribute_col).isNotNull()), "customer_id")
        .groupBy(attribute_col)
        .agg(
            F.count("*").alias("viewers"),
            F.sum("views").alias("view_count"),
            F.avg("views").alias("mean_views"),
        )
    )


def segment_variety(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise the number of distinct product types and brands bought per customer, by gender and birth year."""
    year = F.col("year_of_birth")
    segments = {
        "gender": gender(F.col("is_female")),
        "birth_year": F.when(year.between(*VARIETY_YEARS), year),
    }
    buyers = (
        purchases.select(*PAIR_KEY)
        .join(products, "product_id")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_type").alias("types"),
            F.count_distinct("brand").alias("brands"),
        )
        .join(customers, "customer_id")
    )
    agg_exprs = [F.count("*").alias("buyers")]
    for name in ("types", "brands"):
        agg_exprs += [
            F.avg(name).alias(f"mean_{name}"),
            F.stddev_samp(name).alias(f"sd_{name}"),
        ]
    return explode_segments(buyers, segments).groupBy(*SEGMENT_COLS).agg(*agg_exprs)
