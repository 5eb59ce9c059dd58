"""Tests for the shuffle and storage footprint of feature building."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.support import session_setting
from tillsight.operators.features import build_behaviour_features
from tillsight.session import checkpoint_to_parquet


def test_pairs_are_aggregated_before_customer_shuffle_without_extra_exchange(spark):
    activity_df = spark.range(60).selectExpr(
        "id % 2 AS customer_id", "id % 3 AS product_id", "1 AS views", "0 AS units"
    )
    catalogue_df = spark.range(3).selectExpr(
        "id AS product_id",
        "string(id div 3) AS product_type",
        "string(id) AS brand",
        "id = 0 AS on_sale",
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        features_df = build_behaviour_features(None, activity_df, catalogue_df)
        plan = features_df._jdf.queryExecution().executedPlan().toString()
        assert (
            features_df.select("product_view_count", "type_view_count").collect()
            == [(10, 30)] * 6
        )
    assert plan.count("Exchange") == 3
    assert plan.index("Exchange hashpartitioning(customer_id") < plan.index(
        "HashAggregate"
    )


def test_stored_tables_and_checkpoints_use_zstd_compression(spark, workspace):
    for df in (
        workspace.table("rows").write(spark.range(100)),
        checkpoint_to_parquet(spark.range(100)),
    ):
        assert (
            pq.read_metadata(urlparse(df.inputFiles()[0]).path)
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )
