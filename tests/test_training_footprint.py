"""Tests for memory and disk usage during training."""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillsight.models import memory
from tillsight.models.learners import BoostedTrees
from tillsight.models.training import TrainingRecipe, TrainingSet, train_model
from tillsight.session import run_concurrently, ensure_checkpoint_dir

INPUTS = [f"x{index}" for index in range(20)]
STUMP = BoostedTrees(tree_count=1, max_depth=1)


def make_labelled_pairs(spark, size):
    feature_exprs = (f"id % {index + 2} AS {name}" for index, name in enumerate(INPUTS))
    key_exprs = ["id div 10 AS customer_id", "id AS product_id"]
    return spark.range(size).selectExpr(
        *key_exprs, "id % 9 = 0 AS purchased", *feature_exprs
    )


@pytest.mark.parametrize("room, at_once", [(0.5, 1), (2.5, 2)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, monkeypatch, room, at_once
):
    active_fits, concurrency_levels = [], []

    def fake_fit(estimator, examples_df):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        time.sleep(1.5)
        active_fits.remove(estimator)

    training_set = TrainingSet.prepare(
        make_labelled_pairs(spark, 100), INPUTS, TrainingRecipe()
    )
    required_bytes = memory.cached_bytes(STUMP.estimator(), 100, len(INPUTS))
    monkeypatch.setattr(GBTClassifier, "fit", fake_fit)
    monkeypatch.setattr(memory, "cache_capacity", lambda _: room * required_bytes)
    run_concurrently(spark, [partial(training_set.fit, STUMP)] * 3)
    assert (len(concurrency_levels), max(concurrency_levels)) == (3, at_once)


def test_cache_capacity_is_fraction_of_heap(spark):
    assert 1 << 30 < memory.cache_capacity(spark) < 3 << 30


def test_rebalanced_set_uses_less_than_one_byte_per_value_on_disk(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    training_set = TrainingSet.prepare(
        make_labelled_pairs(spark, 20_000),
        INPUTS,
        TrainingRecipe(resampler="oversample"),
    )
    training_set.fit(STUMP)
    bytes_written = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert (
        0 < bytes_written < training_set.rows.count() * len(training_set.rows.columns)
    )
    assert not training_set.examples.storageLevel.useDisk


def test_fits_waiting_for_memory_materialise_examples_once(spark, monkeypatch):
    rows_evaluated = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_evaluated.add(1)
        return True

    training_set = TrainingSet.prepare(
        make_labelled_pairs(spark, 100), INPUTS, TrainingRecipe()
    )
    training_set = replace(
        training_set, examples=training_set.examples.filter(count_row("x0"))
    )
    monkeypatch.setattr(memory, "cache_capacity", lambda _: 0)
    run_concurrently(spark, [partial(training_set.fit, STUMP)] * 3)
    assert (
        rows_evaluated.value == 100 and not training_set.examples.storageLevel.useDisk
    )


def test_single_fit_oversampling_skips_checkpoint_and_produces_same_model(spark):
    df = make_labelled_pairs(spark, 2_000)
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    recipe = TrainingRecipe(
        BoostedTrees(tree_count=2, max_depth=1, subsample=0.8),
        "oversample",
        drop=("x7", "x16"),
    )
    existing_files = set(checkpoint_dir.rglob("part-*"))
    model = train_model(df, INPUTS, recipe)
    assert not set(checkpoint_dir.rglob("part-*")) - existing_files
    assert_same_rows(
        model.score(df),
        TrainingSet.prepare(df, INPUTS, recipe).fit(recipe.learner).score(df),
    )
