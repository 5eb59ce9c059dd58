"""Tests comparing running sums, ranks and quantiles to plain Python, with and without splitting skewed groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, index_by_key, session_setting
from tillsight.operators.frames import skew_aware_join, create_small_df
from tillsight.operators.items import with_catalogue, with_catalogue_salted
from tillsight.operators.totals import (
    MIN_SLICE_ROWS_SETTING,
    WindowTotal,
    quantile,
    value_ranks,
    with_row_number,
    with_window_totals,
)


@pytest.fixture(params=[4, 100_000], ids=["sliced", "whole"])
def slice_rows(spark, request):
    with session_setting(spark, MIN_SLICE_ROWS_SETTING, request.param):
        yield


def largest_task_share(df) -> float:
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_totals_match_brute_force_with_ties_and_null_keys(spark, slice_rows):
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None] * 6 + list("abcdefghijklmnopqr")
    rows = [
        (
            i,
            rng.choice(groups),
            rng.choice(["x", "y", None]),
            rng.randrange(60) / 4,
            rng.randrange(9),
        )
        for i in range(500)
    ]
    value = F.col("value")
    totals = [
        WindowTotal("running", value, running=True),
        WindowTotal("whole", value),
        WindowTotal("running_within", value, ("kind",), running=True),
        WindowTotal("whole_within", value, ("kind",)),
    ]
    df = create_small_df(
        spark, rows, "id int, owner string, kind string, at double, value int"
    )
    titles_df = create_small_df(
        spark,
        [("hot", "Hot"), ("a", "A"), ("absent", "Absent")],
        "owner string, title string",
    )
    actual = index_by_key(
        with_window_totals(df, ["owner"], [-F.col("at")], totals, attributes=titles_df),
        "id",
    )

    assert len(actual) == len(rows)
    for row_id, owner, kind, at, _ in rows:
        group = [row for row in rows if row[1] == owner]
        assert actual[row_id].whole == sum(row[4] for row in group)
        assert actual[row_id].running == sum(row[4] for row in group if row[3] >= at)
        assert actual[row_id].whole_within == sum(
            row[4] for row in group if row[2] == kind
        )
        assert actual[row_id].running_within == sum(
            row[4] for row in group if row[2] == kind and row[3] >= at
        )
        assert actual[row_id].title == {"hot": "Hot", "a": "A"}.get(owner)


def test_global_row_numbers_are_consecutive(spark, slice_rows):
    numbered_df = with_row_number(spark.range(1000), [], [-F.col("id")], "place")
    assert sorted(map(tuple, numbered_df.collect())) == [
        (i, 1000 - i) for i in range(1000)
    ]


def test_quantiles_match_numpy(spark, slice_rows):
    rng = random.Random(2)
    random_values = [rng.random() for _ in range(301)]
    groups = {
        "one": [5.0],
        "two": [1.0, 4.0],
        "tied": [2.0] * 50 + [3.0],
        "many": random_values,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranks_df = value_ranks(
        create_small_df(spark, rows, "name string, value double"), ["name"], "value"
    )
    actual = dict(
        ranks_df.groupBy("name")
        .agg(F.array(*(quantile("value", p) for p in probabilities)))
        .collect()
    )
    assert actual == {
        name: pytest.approx(np.quantile(values, probabilities))
        for name, values in groups.items()
    }


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(60_000).withColumn(
        "owner", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 4000)
    )
    with (
        session_setting(spark, MIN_SLICE_ROWS_SETTING, 500),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        assert (
            largest_task_share(with_row_number(df, ["owner"], [F.col("id")], "place"))
            < 0.15
        )


def test_skew_aware_join_lets_aqe_split_hot_key(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        assert (
            largest_task_share(df.join(df.groupBy("key").count(), "key", "left")) > 0.5
        )
        assert (
            largest_task_share(skew_aware_join(df, df.groupBy("key").count(), "key"))
            < 0.2
        )


def test_salting_distributes_hot_key_without_aqe(spark):
    views_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS customer_id", "if(id % 2 = 0, 7, id % 5000) AS product_id"
    )
    products_df = spark.range(4_000).selectExpr(
        "id AS product_id", "id % 9 AS product_type", "nullif(id % 5, 0) AS brand"
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        unsalted_df = with_catalogue(views_df, products_df)
        salted_df = with_catalogue_salted(
            views_df, products_df, F.col("product_id").isin(7, 4_999)
        )
        assert largest_task_share(unsalted_df) > 0.5
        assert largest_task_share(salted_df) < 0.2
        assert_same_rows(salted_df, unsalted_df.select(*salted_df.columns))
