"""Tests for table storage: versioning, interrupted writes, upserts and the checkpoint directory."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import mark_latest_version_incomplete, list_versions
from tillsight.sources.store import Workspace


def never_built():
    raise AssertionError("a finished table was built again")


def test_committed_table_is_reused_only_when_settings_match(spark, workspace):
    table = workspace.table("numbers")
    table.ensure(lambda: spark.range(3), made_with=("seed", 1))
    assert table.ensure(never_built, made_with=("seed", 1)).count() == 3
    assert table.ensure(lambda: spark.range(5), made_with=("seed", 2)).count() == 5


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3
    assert table.write(spark.range(4)).count() == 4


def test_incomplete_table_is_rebuilt_without_deleting_versions(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(3))
    mark_latest_version_incomplete(table.path)
    with pytest.raises(FileNotFoundError, match="No finished table"):
        table.read()
    assert table.ensure(lambda: spark.range(7)).count() == 7
    assert list_versions(table.path) == ["v000001", "v000002"]


def test_reader_sees_new_versions_from_other_writers(spark, workspace):
    reader = workspace.table("numbers")
    for size in (1, 2, 3):
        workspace.table("numbers").write(spark.range(size))
        assert reader.read().count() == size


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    df = spark.range(0).select(F.lit("a").alias("part"), "id")
    assert workspace.table("empty").write(df, ["part"]).dtypes == df.dtypes


def test_default_workspaces_get_unique_paths_under_checkpoint_dir(spark):
    first_path = Workspace(spark).path
    second_path = Workspace(spark).path
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
