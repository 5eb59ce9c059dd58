"""Tests that binned boosting and SQL scoring, the much cheaper alternatives to MLlib, match its results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from tests.support import assert_same_rows, executed_plans
from tillsight.models import boosting, purchase_model
from tillsight.models.learners import BoostedTrees, Forest
from tillsight.models.purchase_model import PurchaseModel
from tillsight.models.training import TrainingRecipe, extend_model, train_model
from tillsight.session import checkpoint_dataframe

INPUTS = ["price", "signed", "views", "flag", "sparse", "unknown"]
TREES = BoostedTrees(tree_count=3, max_depth=3)


def make_labelled_pairs(
    spark,
    start,
    size,
    probability_expr="0.02 + 0.3 * price * int(flag) + 0.04 * views + 0.2 * int(signed < -1)",
):
    uniform_expr = "pmod(xxhash64(id, '{}'), 100000) / 100000D".format
    df = spark.range(start, start + size).selectExpr(
        "id",
        f"{uniform_expr('price')} AS price",
        f"6 * {uniform_expr('signed')} - 3 AS signed",
        f"int(6 * {uniform_expr('views')}) AS views",
        f"{uniform_expr('flag')} < 0.4 AS flag",
        f"if(id % 3 = 0, {uniform_expr('sparse')}, NULL) AS sparse",
        "int(NULL) AS unknown",
    )
    id_exprs = ["id div 10 AS customer_id", "id AS product_id"]
    return checkpoint_dataframe(
        df.selectExpr(
            *id_exprs,
            *INPUTS,
            f"{uniform_expr('luck')} < {probability_expr} AS purchased",
        )
    )


def force_large_data_path(monkeypatch):
    """Force the code paths for millions of rows, with multiple blocks and tasks, and disable MLlib's GBT fit and transform."""
    for name, value in {
        "MIN_ROWS": 0,
        "_BLOCK_ROWS": 8_000,
        "_SMALL_TASK": 20_000,
        "_TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(purchase_model, "MIN_PAIRS_TO_COMPILE", 0)
    for mllib_class in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(mllib_class, "fit", None)
    for mllib_class in (GBTClassificationModel, GBTRegressionModel):
        monkeypatch.setattr(mllib_class, "transform", None)


@pytest.mark.parametrize(
    "recipe, size",
    [
        (TrainingRecipe(TREES), 30_000),
        (TrainingRecipe(TREES, "oversample"), 12_000),
        (
            TrainingRecipe(
                replace(TREES, max_depth=10, subsample=0.8, min_leaf_share=0.05, seed=7)
            ),
            60_000,
        ),
        (
            TrainingRecipe(replace(TREES, tree_count=10, max_depth=1, subsample=0.5)),
            15_000,
        ),
        (TrainingRecipe(replace(TREES, min_split_gain=0.01), positive_weight=3), 4_000),
    ],
    ids=["plain", "copies", "deep with large leaves", "many subsamples", "weighted"],
)
def test_large_data_path_matches_mllib_model_and_scores(
    spark, monkeypatch, recipe, size
):
    train_df = make_labelled_pairs(spark, 0, size)
    held_out_df = make_labelled_pairs(spark, 100_000, 2_000)
    mllib_model = train_model(train_df, INPUTS, recipe)
    expected_scores = mllib_model.score(held_out_df).toArrow()
    force_large_data_path(monkeypatch)
    model = train_model(train_df, INPUTS, recipe)
    assert_same_rows(model.score(held_out_df), expected_scores)
    assert model.classifier.totalNumNodes == mllib_model.classifier.totalNumNodes
    assert np.allclose(
        model.classifier.featureImportances.toArray(),
        mllib_model.classifier.featureImportances.toArray(),
    )


def test_large_data_extension_matches_mllib_after_save_and_load(
    spark, monkeypatch, workspace
):
    new_df = make_labelled_pairs(spark, 10_000, 30_000, "0.4 * price")
    held_out_df = make_labelled_pairs(spark, 100_000, 2_000)
    base_model = train_model(
        make_labelled_pairs(spark, 0, 4_000), INPUTS, TrainingRecipe(TREES)
    )
    trees = replace(TREES, min_leaf_share=0.05)
    expected_scores = (
        extend_model(base_model, new_df, trees).score(held_out_df).toArrow()
    )
    force_large_data_path(monkeypatch)
    extend_model(base_model, new_df, trees).save(spark, workspace.folder("model"))
    assert_same_rows(
        PurchaseModel.load(spark, workspace.folder("model")).score(held_out_df),
        expected_scores,
    )


def test_large_data_extension_sorts_only_key_columns(spark, monkeypatch):
    stump = BoostedTrees(tree_count=1, max_depth=1)
    new_df = make_labelled_pairs(spark, 10_000, 12_000)
    base_model = train_model(
        make_labelled_pairs(spark, 0, 2_000), INPUTS, TrainingRecipe(stump)
    )
    force_large_data_path(monkeypatch)
    with executed_plans(spark) as operators:
        extend_model(base_model, new_df, stump)
    sorts = [
        line for line in operators if line.startswith("Sort [") and "customer" in line
    ]
    assert sorts and not any("price" in line for line in sorts)


def test_large_single_class_data_produces_no_splits_or_leaked_cache(spark, monkeypatch):
    df = make_labelled_pairs(spark, 0, 2_000, "0")
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    expected_scores = train_model(df, INPUTS, TrainingRecipe(TREES)).score(df).toArrow()
    initial_rdd_ids = set(get_persistent_rdds())
    force_large_data_path(monkeypatch)
    model = train_model(df, INPUTS, TrainingRecipe(TREES))
    assert_same_rows(model.score(df), expected_scores)
    assert (
        model.classifier.totalNumNodes == TREES.tree_count
        and set(get_persistent_rdds()) <= initial_rdd_ids
    )


def test_large_data_path_supports_other_learners(spark, monkeypatch):
    df = make_labelled_pairs(spark, 0, 2_000)
    recipe = TrainingRecipe(Forest(tree_count=2, max_depth=2))
    expected_scores = train_model(df, INPUTS, recipe).score(df).toArrow()
    force_large_data_path(monkeypatch)
    assert_same_rows(train_model(df, INPUTS, recipe).score(df), expected_scores)
    assert not boosting.should_use_binned_boosting(
        replace(TREES, column_subsample=0.8), 10**9
    )
