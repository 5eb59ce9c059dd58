"""Tests that streaming results match batch results regardless of how views are batched, ordered or replayed."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import PRODUCTS, edge_case_rows
from tests.support import mark_latest_version_incomplete, write_tables
from tillsight.models.datasets import select_split
from tillsight.models.learners import BoostedTrees
from tillsight.models.purchase_model import PurchaseModel
from tillsight.operators.frames import create_small_df
from tillsight.operators.sessions import sessionise, aggregate_visits
from tillsight.operators.totals import skewed_group_predicate
from tillsight.plans import features
from tillsight.streaming.sessions import LiveSessions


def run_with_restart(
    data_dir, views_dir: Path, checkpoint_dir: str, run_stream, incomplete_tables=()
):
    """Stream the views in random order over two runs, simulating a crash in the first run's last batch."""
    views = pq.read_table(f"{data_dir}/product_views.parquet")
    indices = random.Random(8).sample(range(len(views)), len(views))
    batches = [indices[:200], indices[200:300], indices[300:-1], indices[-1:]]
    views_dir.mkdir()
    for batch_id in (0, 1):
        pq.write_table(views.take(batches[batch_id]), views_dir / f"{batch_id}.parquet")
    run_stream(str(views_dir))

    for commit_file in ("1", ".1.crc"):
        Path(checkpoint_dir, "commits", commit_file).unlink()
    for table in incomplete_tables:
        mark_latest_version_incomplete(table)
    for batch_id in (2, 3):
        pq.write_table(views.take(batches[batch_id]), views_dir / f"{batch_id}.parquet")
    pq.write_table(views.slice(0, 0), views_dir / "empty.parquet")
    return run_stream(str(views_dir))


def brute_force_sessions(views):
    type_by_product = {row[0]: row[2] for row in PRODUCTS}
    groups = []
    for customer, viewed_at, product in sorted(
        (row[0], row[2], row[1]) for row in views
    ):
        if (
            not groups
            or groups[-1][0] != customer
            or viewed_at - groups[-1][1][-1] > timedelta(minutes=30)
        ):
            groups.append((customer, [], []))
        groups[-1][1].append(viewed_at)
        groups[-1][2].append(product)
    sessions = []
    for customer, timestamps, products in groups:
        type_counts = Counter(filter(None, map(type_by_product.get, products)))
        top_type = min(
            type_counts, key=lambda name: (-type_counts[name], name), default=None
        )
        sessions.append(
            (
                customer,
                timestamps[0],
                timestamps[-1],
                len(timestamps),
                len(set(products)),
                top_type,
            )
        )
    return sessions


def make_views_df(spark, views):
    return create_small_df(
        spark, views, "customer_id bigint, product_id bigint, viewed_at timestamp_ntz"
    )


def test_sessions_match_brute_force_for_skewed_customers(awkward_shop, tiny_slices):
    visits_df = aggregate_visits(awkward_shop.views, awkward_shop.products)
    assert (
        0
        < visits_df.filter(skewed_group_predicate(visits_df, ["customer_id"])).count()
        < visits_df.count()
    )
    assert sorted(sessionise(visits_df).collect()) == brute_force_sessions(
        edge_case_rows()["product_views"]
    )


def test_late_view_merges_two_sessions_without_rewriting_others(
    spark, awkward_shop, workspace
):
    def timestamp_at(minutes):
        return datetime(2017, 1, 5, 23, 10) + timedelta(minutes=minutes)

    job = LiveSessions(workspace, awkward_shop.products)
    job.apply_batch(
        make_views_df(
            spark,
            [
                (1, 12, timestamp_at(0)),
                (1, 10, timestamp_at(60)),
                (1, 19, timestamp_at(500)),
            ],
        ),
        0,
    )
    job.apply_batch(make_views_df(spark, [(1, 19, timestamp_at(30))]), 1)
    assert sorted(job.read().collect()) == [
        (1, timestamp_at(0), timestamp_at(60), 3, 3, "7"),
        (1, timestamp_at(500), timestamp_at(500), 1, 1, None),
    ]
    changes_df = spark.read.parquet(workspace.folder("sessions/v000002")).select(
        "session_start", "_deleted"
    )
    assert sorted(changes_df.collect()) == [
        (timestamp_at(0), False),
        (timestamp_at(0), True),
        (timestamp_at(60), True),
    ]


def test_batch_reads_only_visits_in_range_of_affected_sessions(
    spark, awkward_shop, workspace
):
    views = [
        (1, 10, datetime(2017, 1, day, 12, minute))
        for day, minute in ((1, 0), (5, 0), (5, 20), (5, 40))
    ]
    job = LiveSessions(workspace, awkward_shop.products)
    job.apply_batch(make_views_df(spark, views[:1]), 0)
    # Corrupt the first day's visit files so that any attempt to reread them fails.
    for file in Path(workspace.folder("visits")).rglob("*.parquet"):
        file.write_bytes(b"not parquet")
    for batch_id in (1, 2, 3):
        job.apply_batch(make_views_df(spark, [views[batch_id]]), batch_id)
    assert sorted(job.read().collect()) == brute_force_sessions(views)


def score_in_batch(workspace, data_dir, **date_kwargs):
    """Score every viewed pair with the saved model, using features built from all views in one batch."""
    spark, tables = workspace.spark, edge_case_rows()
    tables["labels_predict"] = {(*row[:2], None) for row in tables["product_views"]}
    features_df = select_split(
        features.build_improved_features(
            spark, write_tables(data_dir, **tables), **date_kwargs
        ),
        "predict",
    )
    return PurchaseModel.load(spark, workspace.folder("model")).score(features_df)
