"""Jobs that load and clean raw data."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import AS_OF, CUTOFF
from tillsight.operators import cleaning
from tillsight.operators.audits import profile_columns
from tillsight.operators.frames import union_with_tag
from tillsight.session import checkpoint_dataframe, run_concurrently
from tillsight.sources.exports import (
    PURCHASE_EXPORTS,
    VIEW_EXPORTS,
    LoadedExports,
    format_counters,
    parse_exports,
)
from tillsight.sources.shop import Shop
from tillsight.sources.staging import RAW_TABLES, stage_tables
from tillsight.sources.store import Workspace

_NUMERIC_TABLES = ("customers", "products", "purchases", "product_views")


def stage_raw_tables(
    spark: SparkSession, raw_dir: str, staged_dir: str, multi_line: Sequence[str] = ()
) -> DataFrame:
    """Load the six raw CSV files into cleaned staging tables and profile every staged column.

    Fully staged tables are skipped, so the job can be rerun after an interruption.
    """
    staged = stage_tables(spark, raw_dir, staged_dir, multi_line)
    return union_with_tag(
        {name: profile_columns(staged.table(name)) for name in RAW_TABLES}, "table_name"
    )


def load_purchase_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse purchase export files into typed rows, quarantining malformed lines. Each file is loaded only once."""
    export_store = LoadedExports(
        spark, Workspace(spark, work_dir).folder("purchase_exports"), PURCHASE_EXPORTS
    )
    export_store.load(Shop.open(spark, data_dir).export_lines)
    return export_store.rows()


def load_view_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse view export files, allowing schema drift in the counter columns. Each file is loaded only once.

    Extra counters are stored as a map and returned as ``name=number`` text.
    """
    export_store = LoadedExports(
        spark, Workspace(spark, work_dir).folder("view_exports"), VIEW_EXPORTS
    )
    export_store.load(Shop.open(spark, data_dir).export_lines)
    return export_store.rows().withColumn(
        "extra_counters", format_counters(F.col("extra_counters"))
    )


def export_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export lines that a load would reject, by file and reason, without writing anything."""
    lines = Shop.open(spark, data_dir).export_lines
    parsed_df = union_with_tag(
        {
            "purchases": parse_exports(lines, PURCHASE_EXPORTS),
            "views": parse_exports(lines, VIEW_EXPORTS),
        },
        "export_kind",
    )
    return (
        parsed_df.groupBy("export_kind", "file_name", "reason")
        .agg(
            F.count("reason").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("line_count") > 0)
    )


def clean_products(
    spark: SparkSession, data_dir: str, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Convert catalogue prices to pence, impute missing listing timestamps and add ``days_on_site``."""
    return cleaning.with_days_on_site(
        cleaning.clean_catalogue(Shop.open(spark, data_dir).products), as_of
    )


def split_purchases_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | datetime = CUTOFF,
) -> DataFrame:
    """Clean purchases and write them partitioned by period (history or outcome) to allow partition pruning."""
    purchases = cleaning.with_purchase_period(
        cleaning.clean_purchases(Shop.open(spark, data_dir).purchases), cutoff
    )
    return (
        Workspace(spark, work_dir)
        .table("purchases")
        .write(purchases, ["purchase_period"], made_with=cutoff)
    )


def compact_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the narrowest lossless type for each numeric column and write the downcast tables."""
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def downcast_table(name: str) -> DataFrame:
        df = cleaning.convert_decimals_to_pence(shop.table(name))
        ranges = checkpoint_dataframe(cleaning.profile_integer_ranges(df))
        workspace.table(f"compact_{name}").write(cleaning.downcast_integers(df, ranges))
        return ranges

    reports = run_concurrently(
        spark, [partial(downcast_table, name) for name in _NUMERIC_TABLES]
    )
    return union_with_tag(dict(zip(_NUMERIC_TABLES, reports)), "table_name")
