"""Tests for streaming view counts, which keep all aggregation state in their stored table."""

from datetime import datetime

import pytest

from tests.support import list_versions
from tillsight.operators.frames import create_small_df
from tillsight.streaming.view_counts import LiveViewCounts


def make_views_df(spark, *days):
    rows = [(1, 10, datetime(2017, 1, day)) for day in days]
    return create_small_df(
        spark, rows, "customer_id bigint, product_id bigint, viewed_at timestamp_ntz"
    )


@pytest.fixture
def job(spark, workspace):
    products_df = create_small_df(
        spark,
        [(10, "shoes", None)],
        "product_id bigint, product_type string, brand string",
    )
    return LiveViewCounts(workspace, products_df, make_views_df(spark))


def test_batches_are_counted_exactly_once_across_replays_and_compaction(
    spark, workspace, job
):
    for batch_id, day in [(0, 3), (1, 9), (1, 9), (2, 1), (3, 2), (3, 2)]:
        job.apply_batch(make_views_df(spark, day, day), batch_id)
    assert len(list_versions(workspace.folder("view_totals"))) > 4
    last_viewed_at = datetime(2017, 1, 9)
    assert sorted(job.read().collect()) == [
        (1, "product", "10", 8, last_viewed_at),
        (1, "type", "shoes", 8, last_viewed_at),
    ]


def test_apply_batch_raises_when_previous_batch_is_missing(spark, job):
    with pytest.raises(ValueError, match="lack batch 0"):
        job.apply_batch(make_views_df(spark, 1), 1)
