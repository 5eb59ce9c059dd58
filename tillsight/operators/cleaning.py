"""Clean the raw tables and downcast their numeric types."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tillsight.defaults import AS_OF, CUTOFF, NO_DISCOUNT, UNKNOWN
from tillsight.functions.encoding import text_or_default, to_pence
from tillsight.functions.parsing import parse_time
from tillsight.functions.times import (
    days_since,
    from_epoch_seconds,
    timestamp_literal,
    seconds_since,
)
from tillsight.operators.frames import skew_aware_join

# Signed integer types with their width in bits, narrowest first.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def clean_customers(customers: DataFrame) -> DataFrame:
    """Fill missing countries with 'Unknown'."""
    return customers.withColumn("country", text_or_default(F.col("country"), UNKNOWN))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Replace ``purchase_price`` with ``price_pence`` and fill missing discount types with 'No Discount'."""
    return purchases.withColumns(
        {
            "purchase_price": to_pence(F.col("purchase_price")),
            "discount_type": text_or_default(F.col("discount_type"), NO_DISCOUNT),
        }
    ).withColumnRenamed("purchase_price", "price_pence")


def convert_price_to_pence(products: DataFrame) -> DataFrame:
    """Replace ``price`` with ``price_pence``."""
    return products.withColumn("price", to_pence(F.col("price"))).withColumnRenamed(
        "price", "price_pence"
    )


def clean_catalogue(products: DataFrame) -> DataFrame:
    """Convert prices to pence and impute missing listing times."""
    return fill_listing_times(convert_price_to_pence(products))


def fill_listing_times(products: DataFrame) -> DataFrame:
    """Parse ``date_on_site``, impute missing values, and record each value's source in ``date_source``.

    Valid timestamps are kept (``own``). The rest are imputed with the brand mean (``brand``), falling
    back to the global mean (``overall``), which includes the brand-imputed values. Means use decimal
    arithmetic, and only the final timestamp is rounded to seconds (half to even).
    """
    parsed = products.withColumn(
        "own", seconds_since(parse_time(F.col("date_on_site")))
    )
    brand_stats = (
        parsed.groupBy("brand")
        .agg(
            F.sum("own").alias("seconds"),
            F.count("own").alias("dated"),
            F.count("*").alias("size"),
        )
        .filter(F.col("dated") > 0)
        .withColumn(
            "filled",
            F.when(F.col("brand").isNull(), F.col("dated")).otherwise(F.col("size")),
        )
    )
    brand_means = brand_stats.select(
        "brand", (F.col("seconds") / F.col("dated")).alias("brand_mean")
    )
    filled_seconds = F.col("seconds") * F.col("filled") / F.col("dated")
    overall_mean = brand_stats.agg(
        F.sum(filled_seconds).cast("decimal(28,6)") / F.sum("filled")
    ).scalar()

    date_source = (
        F.when(F.col("own").isNotNull(), "own")
        .when(F.col("brand_mean").isNotNull(), "brand")
        .otherwise("overall")
    )
    listing_time = from_epoch_seconds(
        F.bround(F.coalesce("own", "brand_mean", overall_mean))
    )
    return (
        skew_aware_join(parsed, brand_means, "brand")
        .withColumns({"date_on_site": listing_time, "date_source": date_source})
        .select(*products.columns, "date_source")
    )


def with_days_on_site(
    catalogue: DataFrame, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Add the listing time minus ``as_of`` in whole days; negative for products already listed."""
    return catalogue.withColumn(
        "days_on_site", days_since(F.col("date_on_site"), as_of)
    )


def get_history_purchases(
    purchases: DataFrame, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Return purchases strictly before ``cutoff``, the only ones that features may use."""
    return purchases.filter(_is_history(cutoff))


def get_outcome_purchases(
    purchases: DataFrame, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Return purchases at or after ``cutoff``, which are the prediction targets."""
    return purchases.filter(~_is_history(cutoff))


def with_purchase_period(
    purchases: DataFrame, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Add ``purchase_period``, either 'history' or 'outcome'."""
    return purchases.withColumn(
        "purchase_period", F.when(_is_history(cutoff), "history").otherwise("outcome")
    )


def _is_history(cutoff: date | datetime) -> Column:
    return F.col("purchased_at") < timestamp_literal(cutoff)


def convert_decimals_to_pence(df: DataFrame) -> DataFrame:
    """Convert every decimal column to pence, keeping its name. All decimal columns are assumed to be monetary."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: to_pence(F.col(name)) for name in decimal_cols})


def profile_integer_ranges(df: DataFrame) -> DataFrame:
    """Compute each integer column's min, max, null count and narrowest safe type in a single pass."""
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    range_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(name).cast("bigint").alias("min_value"),
            F.max(name).cast("bigint").alias("max_value"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in integer_cols
    ]
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    narrow_type = F.when(
        min_value.isNull() | ((min_value >= 0) & (max_value <= 1)), "boolean"
    )
    for data_type, bits in _INTEGER_BITS.items():
        narrow_type = narrow_type.when(
            (min_value >= -(2 ** (bits - 1))) & (max_value < 2 ** (bits - 1)), data_type
        )
    return (
        df.agg(F.array(*range_exprs).alias("ranges"))
        .select(F.inline("ranges"))
        .withColumn("narrow_type", narrow_type.otherwise("bigint"))
    )


def downcast_integers(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cast columns to the types in ``ranges``, the one-row-per-column output of ``profile_integer_ranges``."""
    target_types = ranges.select("column_name", "narrow_type").collect()
    return df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in target_types}
    )
