"""Tests for raw CSV and export ingestion, and for the tables written by the loading and auditing jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, index_by_key, run_sql, list_versions
from tillsight.operators.cleaning import convert_decimals_to_pence
from tillsight.plans import auditing, auditing_sql, loading, loading_sql
from tillsight.sources.exports import PURCHASE_EXPORTS, VIEW_EXPORTS, LoadedExports

STAGED_SQL = {
    "customers": "SELECT * REPLACE (coalesce(nullif(country, ''), 'Unknown') AS country) FROM customers",
    "products": f"""SELECT product_id, brand, product_type, price_pence AS price, on_sale, date_on_site
                    FROM ({loading_sql.CLEAN_PRODUCTS})""",
    "purchases": f"""SELECT customer_id, product_id, price_pence AS purchase_price, discount_type, purchased_at
                     FROM ({loading_sql.PURCHASES_BY_PERIOD})""",
}


def test_export_lines_are_loaded_or_rejected_with_reason(
    spark, awkward_shop, workspace
):
    exports = LoadedExports(spark, workspace.folder("exports"), PURCHASE_EXPORTS)
    exports.load(awkward_shop.export_lines)
    rejected = index_by_key(exports.rejected(), "file_name", "line_no")

    assert sorted(row.price_pence for row in exports.rows().collect()) == [
        50,
        310,
        700,
        1999,
        1999,
        999_999_999_999,
    ]
    assert [
        rejected["purchases_1.txt", line_no].reason for line_no in range(7, 16)
    ] == [
        "bad customer_id",
        "bad price_pence",
        "bad price_pence",
        "bad purchased_at",
        "wrong number of fields",
        "wrong number of fields",
        "broken quotes",
        "wrong number of fields",
        "bad customer_id",
    ]
    assert rejected["purchases_1.txt", 8].line_text == "1,10,1.234,,2017-02-01 10:00:00"
    invalid_header_keys = {
        key for key, row in rejected.items() if row.reason == "no valid header"
    }
    assert invalid_header_keys == {
        ("purchases_3.txt", 1),
        ("purchases_3.txt", 2),
        ("purchases_headless.txt", 2),
    }


def test_reloading_files_is_idempotent(spark, awkward_shop, workspace):
    lines_df = awkward_shop.export_lines
    exports = LoadedExports(spark, workspace.folder("exports"), VIEW_EXPORTS)
    exports.load(lines_df.filter(F.col("file_name").isin("views_2.txt", "views_3.txt")))
    exports.load(lines_df)
    exports.load(lines_df)

    counters = sorted((row.extra_counters for row in exports.rows().collect()), key=len)
    assert counters == [{}, {}, {"zoomOuts": 7, "a": 1, "a1": 2, "Z": 3}]
    assert exports.rejected().count() == 7
    assert len(list_versions(workspace.folder("exports"))) == 2


def test_rejection_report_counts_rejected_lines(spark, awkward_dir):
    report = index_by_key(
        loading.export_rejection_report(spark, awkward_dir), "file_name", "reason"
    )
    assert sum(row.line_count for row in report.values()) == 12 + 7
    assert tuple(report["purchases_1.txt", "wrong number of fields"])[-2:] == (3, 11)


def test_history_and_outcomes_are_written_to_separate_partitions(
    spark, awkward_dir, workspace
):
    cutoff = date(2016, 12, 1)
    loading.split_purchases_at_cutoff(spark, awkward_dir, workspace.path, cutoff)
    history_df = spark.read.parquet(
        f"{workspace.table('purchases').latest().path}/purchase_period=history"
    )
    assert (
        history_df.count()
        == run_sql(
            awkward_dir, f"FROM purchases WHERE purchased_at < '{cutoff}'"
        ).num_rows
    )


def test_downcasting_is_lossless(spark, awkward_dir, awkward_shop, workspace):
    report = index_by_key(
        loading.compact_types(spark, awkward_dir, workspace.path),
        "table_name",
        "column_name",
    )
    for name in {table for table, _ in report}:
        original_df, downcast_df = (
            convert_decimals_to_pence(awkward_shop.table(name)),
            workspace.table(f"compact_{name}").read(),
        )
        dtypes = {
            (name, column): dtype
            for column, dtype in downcast_df.dtypes
            if (name, column) in report
        }
        assert dtypes == {key: report[key].narrow_type for key in dtypes}
        assert_same_rows(
            downcast_df.select(
                *(F.col(column).cast(dtype) for column, dtype in original_df.dtypes)
            ),
            original_df,
        )


def test_integrity_audit_writes_missing_keys_matching_report(
    spark, awkward_dir, workspace
):
    report = auditing.integrity_audit(spark, awkward_dir, workspace.path).collect()
    missing_by_kind = {
        kind: workspace.table(f"missing_{kind}_keys").read().collect()
        for kind in auditing.AUDITED_RELATIONSHIPS
    }
    for check in report:
        keys = [
            row
            for row in missing_by_kind[check.key_kind]
            if (row.source_table, row.target_table) == check[1:3]
        ]
        assert (len(keys), sum(row.row_count for row in keys)) == (
            check.missing_keys,
            check.missing_rows,
        )
    assert [row[:2] for row in missing_by_kind["pair"]] == [(2, 27)]


def test_leakage_audit_writes_leaked_purchases_and_shared_customers(
    spark, awkward_dir, workspace
):
    report = auditing.split_leakage_audit(spark, awkward_dir, workspace.path).first()
    assert (
        workspace.table("leaked_purchases").read().count()
        == report.leaked_purchases
        > report.leaked_pairs
    )
    assert workspace.table("shared_customers").read().collect() == [(2,)]


def test_denormalising_reports_row_and_null_counts(spark, awkward_dir, workspace):
    denormalised = auditing.denormalise_labels(
        spark, awkward_dir, workspace.path
    ).toArrow()
    row_counts = dict(workspace.table("denormalised_row_counts").read().collect())
    null_counts = index_by_key(
        workspace.table("denormalised_null_counts").read(), "column_name"
    )
    assert row_counts["result"] == denormalised.num_rows > row_counts["labels_training"]
    expected = {
        name: denormalised[name].null_count for name in denormalised.column_names
    }
    assert {name: row.null_count for name, row in null_counts.items()} == expected


def test_pair_timeline_filters_by_customer_and_product(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"FROM ({auditing_sql.PAIR_TIMELINE}) WHERE customer_id = 2 AND product_id = 11",
    )
    assert expected.num_rows
    assert_same_rows(
        auditing.pair_timeline(spark, awkward_dir, customer_id=2, product_id=11),
        expected,
    )
