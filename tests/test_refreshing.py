"""Tests for daily merges and rescoring: arrival order, reruns and interruptions must not affect the result."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import edge_case_rows
from tests.support import (
    assert_same_rows,
    run_sql,
    mark_latest_version_incomplete,
    list_versions,
    write_tables,
)
from tillsight.models.learners import BoostedTrees
from tillsight.plans import features, refreshing, refreshing_sql

CUSTOMERS = (
    refreshing.refresh_customer_features,
    refreshing_sql.CURRENT_CUSTOMER_FEATURES,
)
ITEMS = (refreshing.refresh_item_popularity, refreshing_sql.CURRENT_ITEM_POPULARITY)


def corrupt_file(path: Path) -> None:
    """Simulate corruption, preserving the file's size and timestamps so that only a read can detect it."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("job", "sql", "stopped_in"),
    [
        (*CUSTOMERS, ["customer_counts"]),
        (*ITEMS, ["item_buyers"]),
        (*ITEMS, ["item_popularity", "item_buyers"]),
    ],
    ids=["customers", "items, stop between the writes", "items, stop before them"],
)
def test_refresh_matches_full_rebuild_after_late_data_and_interruptions(
    spark, awkward_dir, workspace, tmp_path, job, sql, stopped_in
):
    # Each file contains pre-cutoff rows and late-arriving rows for days already covered by earlier files.
    purchases = pq.read_table(f"{awkward_dir}/purchases.parquet")
    purchases_dir = tmp_path / "purchases"
    purchases_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            purchases.take(list(range(file_index, len(purchases), 3))),
            purchases_dir / f"{file_index}.parquet",
        )
        job(spark, awkward_dir, workspace.path, str(purchases_dir))
        if file_index == 0:
            corrupt_file(purchases_dir / "0.parquet")
        for table in stopped_in if file_index == 1 else []:
            mark_latest_version_incomplete(workspace.folder(table))

    versions_before = list_versions(workspace.folder(stopped_in[0]))
    assert_same_rows(
        job(spark, awkward_dir, workspace.path, str(purchases_dir)),
        run_sql(awkward_dir, sql),
    )
    assert list_versions(workspace.folder(stopped_in[0])) == versions_before


@pytest.mark.parametrize(("job", "sql"), [CUSTOMERS, ITEMS], ids=["customers", "items"])
def test_overwriting_purchases_or_catalogue_triggers_rebuild(
    spark, workspace, tmp_path, job, sql
):
    tables = edge_case_rows()
    data_dir = write_tables(tmp_path / "shop", **tables)
    job(spark, data_dir, workspace.path)
    tables["purchases"] += [
        (77, 14, 5, None, datetime(2016, 12, 30)),
        (78, 14, 5, None, datetime(2017, 1, 1)),
    ]
    tables["products"] = [
        (product_id, "9", *rest) for product_id, _, *rest in tables["products"]
    ]
    changed_dir = write_tables(tmp_path / "changed", **tables)
    for file_name in ("purchases.parquet", "products.parquet"):
        Path(data_dir, file_name).write_bytes(Path(changed_dir, file_name).read_bytes())
        assert_same_rows(job(spark, data_dir, workspace.path), run_sql(data_dir, sql))
