"""Tests for fold assignment, sampling and random resampling: exact sizes, uniformity and determinism."""

from collections import Counter

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tests.support import assert_same_rows, index_by_key
from tillsight.defaults import PAIR_KEY
from tillsight.models.datasets import FoldStore
from tillsight.operators.rebalancing import ClassBalance, oversample, undersample
from tillsight.operators.sampling import (
    exact_sample_predicate,
    limit_by_key,
    sample_with_replacement,
    sample_without_replacement,
)
from tillsight.plans import sampling


def make_labelled_pairs(spark, size, label_expr="id % 10 = 0"):
    columns = [
        "id div 7 AS customer_id",
        "id AS product_id",
        f"{label_expr} AS purchased",
        "-id AS extra",
    ]
    return spark.range(size).selectExpr(*columns)


def repartition_and_reorder(df):
    return df.repartition(3).sortWithinPartitions(F.desc("product_id"))


def assert_balanced(fold_totals, customer_totals):
    assert max(fold_totals) - min(fold_totals) <= 0.02 * sum(customer_totals) + 2 * max(
        customer_totals
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_folds_are_balanced_and_assign_each_customer_once(
    spark, request, workspace, tables
):
    data_dir = request.getfixturevalue(tables)
    customers = index_by_key(
        sampling.assign_customer_folds(spark, data_dir, workspace.path), "customer_id"
    ).values()
    folds = index_by_key(sampling.fold_sizes(spark, data_dir, workspace.path), "fold")
    pair_count = spark.read.parquet(f"{data_dir}/labels_training.parquet").count()
    assert sum(fold.pair_count for fold in folds.values()) == pair_count
    for name in ("pair_count", "positive_count"):
        assert_balanced(
            [folds[fold][name] for fold in range(3)],
            [customer[name] for customer in customers],
        )
    assert all(
        customer.fold_percent == folds[customer.fold].fold_percent
        for customer in customers
    )


def test_reopened_fold_store_preserves_fold_count(awkward_shop, workspace):
    stored = FoldStore(awkward_shop, workspace, fold_count=5, seed=1)
    reopened = FoldStore.reopen(awkward_shop, workspace)
    assert (reopened.fold_count, reopened.origin) == (5, stored.origin)


@pytest.mark.parametrize(
    "operation",
    [
        oversample,
        undersample,
        lambda df: sample_with_replacement(df, 50),
        lambda df: sample_without_replacement(df, 50),
    ],
)
def test_sampling_is_independent_of_row_order(spark, operation):
    df = make_labelled_pairs(spark, 700)
    assert_same_rows(operation(repartition_and_reorder(df)), operation(df))


@pytest.mark.parametrize("size", [0, 1, 777, 19_999, 20_000, 20_001])
def test_exact_sample_predicate_selects_requested_row_count(spark, tiny_slices, size):
    df = make_labelled_pairs(spark, 20_000)
    assert df.filter(exact_sample_predicate(df, size)).count() == min(size, 20_000)


@pytest.mark.parametrize("purchased", ["id % 10 = 0", "id % 10 <> 0"])
def test_rebalancing_is_exact_and_uniform(spark, purchased):
    df = make_labelled_pairs(spark, 20_000, purchased)
    is_minority = F.col("product_id") % 10 == 0
    undersampled_df = undersample(df)
    oversampled_df = oversample(df)

    assert ClassBalance.of(undersampled_df) == ClassBalance(2_000, 2_000)
    assert undersampled_df.exceptAll(df).isEmpty()
    assert ClassBalance.of(oversampled_df) == ClassBalance(18_000, 18_000)
    assert_same_rows(oversampled_df.distinct(), df)
    for sample_df, expected in (
        (undersampled_df.filter(~is_minority), 500),
        (oversampled_df.filter(is_minority), 4_500),
    ):
        bucket_counts = [
            row["count"]
            for row in sample_df.groupBy(F.expr("product_id div 5000"))
            .count()
            .collect()
        ]
        assert bucket_counts == pytest.approx([expected] * 4, abs=4 * expected**0.5)
    # Independent draws give approximately Poisson counts, whose variance equals their mean of 8.
    assert oversampled_df.filter(is_minority).groupBy(*PAIR_KEY).count().agg(
        F.variance("count")
    ).first()[0] == pytest.approx(8, rel=0.15)


@pytest.mark.parametrize(
    ("size", "purchased"),
    [(10, "id % 2 = 0"), (10, "true"), (10, "false"), (0, "true")],
)
def test_rebalancing_is_noop_for_balanced_or_single_class_input(spark, size, purchased):
    df = make_labelled_pairs(spark, size, purchased)
    assert_same_rows(oversample(df), df)
    assert_same_rows(undersample(df), df)


def test_rebalancing_job_results_match_stored_tables(
    spark, awkward_dir, awkward_shop, workspace
):
    rows_by_pair = index_by_key(
        sampling.oversample_minority(spark, awkward_dir, workspace.path), *PAIR_KEY
    )
    stored_counts = Counter(
        row[:2] for row in workspace.table("oversampled").read().collect()
    )
    assert {pair: row.copies for pair, row in rows_by_pair.items()} == stored_counts

    flagged_df = sampling.undersample_majority(spark, awkward_dir, workspace.path)
    assert_same_rows(flagged_df.drop("kept"), awkward_shop.labels_training)
    assert_same_rows(
        flagged_df.filter("kept").drop("kept"), workspace.table("undersampled").read()
    )


def test_sample_size_larger_than_table(spark, awkward_dir, awkward_shop):
    labels = set(awkward_shop.labels_training.collect())
    samples = index_by_key(
        sampling.sample_training_rows(spark, awkward_dir), "with_replacement", "draw_no"
    )
    assert set(samples) == {(False, i + 1) for i in range(len(labels))} | {
        (True, i + 1) for i in range(1000)
    }
    assert {row[2:] for row in samples.values() if not row.with_replacement} == labels
    assert {row[2:] for row in samples.values()} == labels


def test_sampling_with_replacement_has_expected_duplicate_rate(spark, tiny_slices):
    sampled_ids = [
        row.product_id
        for row in sample_with_replacement(
            make_labelled_pairs(spark, 10_000), 5_000
        ).collect()
    ]
    assert len(sampled_ids) == 5_000
    assert len(set(sampled_ids)) == pytest.approx(10_000 * (1 - 0.9999**5_000), abs=100)
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(5_000, abs=170)


def test_empty_table_returns_empty_samples(spark, empty_dir):
    assert sampling.sample_training_rows(spark, empty_dir).isEmpty()


def test_limit_by_key_returns_first_rows_of_large_table(spark):
    limited_df = limit_by_key(
        repartition_and_reorder(make_labelled_pairs(spark, 50_000)), 1_000
    )
    assert sorted((row.row_no, row.product_id) for row in limited_df.collect()) == [
        (i + 1, i) for i in range(1_000)
    ]
