"""Tests for splitting a stored table by key membership."""

from datetime import date

import pytest
from tillsight.operators import membership


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_splits_rows_into_matched_and_unmatched(
    spark, workspace, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(membership, "_BROADCAST_BLOCKS", broadcast_blocks)
    stored_df = workspace.table("rows").write(
        spark.range(0, 7_000, 1, 3).selectExpr("id", "nullif(id div 2, 0) AS key")
    )
    keys_df = spark.range(2_000).selectExpr("nullif(3 * (id % 700), 0) AS key")
    matched_df, unmatched_df = membership.split_by_membership(stored_df, keys_df)
    expected_ids = {row_id for row_id in range(2, 4_200) if row_id // 2 % 3 == 0}
    assert matched_df.columns == unmatched_df.columns == stored_df.columns
    assert sorted(row.id for row in matched_df.collect()) == sorted(expected_ids)
    assert sorted(row.id for row in unmatched_df.collect()) == sorted(
        set(range(7_000)) - expected_ids
    )
