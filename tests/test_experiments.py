"""Tests for cross-validation, comparisons and random search. They share a workspace, so they reuse the same folds."""

from dataclasses import replace

import pytest
from tillsight.models import search
from tillsight.models.datasets import FoldStore
from tillsight.models.learners import COMPARED_LEARNERS, BoostedTrees
from tillsight.models.training import TrainingRecipe
from tillsight.operators.frames import union_with_tag
from tillsight.operators.metrics import COUNT_COLS
from tillsight.operators.rebalancing import ClassBalance
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace

TREES = BoostedTrees(tree_count=3, max_depth=3)
RECIPE = TrainingRecipe(TREES)
GRID = {"tree_count": (1, 2), "max_depth": (1, 2, 3), "learning_rate": (0.1, 0.3)}


@pytest.fixture(scope="module")
def shared(spark):
    return Workspace(spark)


@pytest.fixture(scope="module")
def totals(spark, medium_dir):
    balance = ClassBalance.of(Shop.open(spark, medium_dir).labels_training)
    return [balance.size, balance.positives]


def sum_counts(*rows):
    return [sum(row[name] for row in rows) for name in COUNT_COLS]


def beats_random_baseline(row):
    return row.avg_precision > 1.3 * row.positive_count / row.pair_count


def test_trial_rows_limits_every_validation_fold(spark, medium_dir, shared):
    folds = FoldStore(Shop.open(spark, medium_dir), shared)
    trials = search.random_search(
        folds, shared.child("quick_search"), GRID, 1, trial_rows=2_000
    )
    assert [row.valid_pairs for row in search.get_fold_results(trials).collect()] == [
        2_000
    ] * 3


def test_hyperparameter_samples_are_distinct_and_prefix_stable():
    samples = search.sample_hyperparameters(search.SEARCH_GRID, 100)
    assert len(set(samples)) == 100
    assert search.sample_hyperparameters(search.SEARCH_GRID, 7) == samples[:7]
    assert len(search.sample_hyperparameters(GRID, 100)) == 12
