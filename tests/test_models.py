"""Tests for model training, persistence and scoring: holdout accuracy, exact save/load round trips and restarts."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from tests.support import (
    assert_same_rows,
)
from tillsight.models.learners import (
    FINAL_TREES,
    SUBMISSION_TREES,
    BoostedTrees,
    Forest,
)
from tillsight.models.purchase_model import PurchaseModel
from tillsight.models.training import TrainingRecipe, extend_model, train_model
from tillsight.operators.metrics import log_loss, roc_auc
from tillsight.plans import features
from tillsight.session import checkpoint_dataframe

TINY_TREES = BoostedTrees(tree_count=3, max_depth=2, subsample=0.8)
INPUTS = ["x", "y", "unknown"]


def make_training_pairs(
    spark, start_id, chance="0.02 + 0.4 * int(x > 0.7)", size=6_000
):
    """Generate labelled customer-product pairs. ``chance`` is a SQL expression for the purchase probability."""
    uniform_sql = "pmod(xxhash64(id, '{}'), 1000) / 1000"
    df = spark.range(start_id, start_id + size).selectExpr(
        "id", f"{uniform_sql.format('x')} AS x", f"{uniform_sql.format('y')} AS y"
    )
    label_expr = f"{uniform_sql.format('luck')} < {chance} AS purchased"
    id_exprs = ["id div 10 AS customer_id", "id AS product_id"]
    return checkpoint_dataframe(
        df.selectExpr(*id_exprs, "x", "y", "int(NULL) AS unknown", label_expr)
    )


def compute_auc(scored_df):
    return (
        roc_auc(scored_df.withColumn("score", F.col("purchase_probability")))
        .first()
        .roc_auc
    )


def assert_learns_and_round_trips(spark, workspace, recipe):
    model = train_model(make_training_pairs(spark, 0), INPUTS, recipe)
    holdout_df = make_training_pairs(spark, 10_000)
    scored_df = model.score(holdout_df)
    assert compute_auc(scored_df) > 0.8
    assert scored_df.agg(F.avg("purchase_probability")).first()[0] == pytest.approx(
        0.14, abs=0.03
    )

    model.save(spark, workspace.folder("model"))
    assert_same_rows(
        PurchaseModel.load(spark, workspace.folder("model")).score(holdout_df),
        scored_df,
    )


@pytest.mark.parametrize(
    "recipe",
    [
        TrainingRecipe(TINY_TREES, "oversample"),
        TrainingRecipe(TINY_TREES, "smote", drop=("y",)),
        TrainingRecipe(Forest(tree_count=20, max_depth=4), "tomek", drop=("unknown",)),
        TrainingRecipe(
            Forest(tree_count=20, max_depth=4, bootstrap=False), positive_weight=5
        ),
    ],
    ids=["oversampled", "synthetic", "cleaned forest", "weighted extra trees"],
)
def test_recipes_produce_calibrated_models(spark, workspace, recipe):
    assert_learns_and_round_trips(spark, workspace, recipe)


def test_supports_custom_classifier_and_resampler(spark, workspace):
    def undersample_majority(df, inputs, seed):
        return df.filter("purchased OR product_id % 2 = 0")

    recipe = TrainingRecipe(
        LogisticRegression(maxIter=10), undersample_majority, scale=True
    )
    assert_learns_and_round_trips(spark, workspace, recipe)


def test_training_is_deterministic_across_partition_counts_and_sessions(spark):
    def train_and_score(session, num_partitions):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        train_df = make_training_pairs(session, 0, size=60_000).repartition(
            num_partitions
        )
        return train_model(train_df, INPUTS, TrainingRecipe(TINY_TREES)).score(
            make_training_pairs(session, 0)
        )

    assert_same_rows(
        train_and_score(spark.newSession(), 1), train_and_score(spark.newSession(), 5)
    )


@pytest.mark.parametrize("learner", [TINY_TREES, Forest(tree_count=2)])
def test_training_without_positive_labels_produces_valid_probabilities(spark, learner):
    train_df = make_training_pairs(spark, 0, chance="0")
    model = train_model(train_df, INPUTS, TrainingRecipe(learner, "undersample"))
    assert 0 <= model.score(train_df).first().purchase_probability < 0.5


def test_rejects_invalid_recipes_and_empty_training_data(spark):
    with pytest.raises(ValueError, match="Unknown resampler"):
        TrainingRecipe(resampler="adasyn")
    with pytest.raises(ValueError, match="not inputs"):
        train_model(make_training_pairs(spark, 0), INPUTS, TrainingRecipe(drop=("z",)))
    with pytest.raises(ValueError, match="no training rows"):
        train_model(make_training_pairs(spark, 0).limit(0), INPUTS, TrainingRecipe())


def test_extend_model_adapts_to_drift_and_preserves_base_classifier(spark, workspace):
    drifted_probability = "0.02 + 0.4 * int(x > 0.7) + 0.3 * int(y > 0.8)"
    base_model = train_model(
        make_training_pairs(spark, 0), INPUTS, TrainingRecipe(TINY_TREES, "undersample")
    )
    extended_once = extend_model(
        base_model, make_training_pairs(spark, 10_000, drifted_probability), TINY_TREES
    )
    extended_twice = extend_model(
        extended_once,
        make_training_pairs(spark, 20_000, drifted_probability),
        TINY_TREES,
    )

    holdout_df = make_training_pairs(spark, 30_000, drifted_probability)
    loss_expr = log_loss("purchase_probability")
    losses = [
        model.score(holdout_df).agg(loss_expr).first()[0]
        for model in (base_model, extended_once, extended_twice)
    ]
    assert losses[0] > losses[1] > losses[2]
    assert (
        compute_auc(extended_twice.score(holdout_df))
        > compute_auc(base_model.score(holdout_df)) + 0.05
    )
    assert extended_twice.classifier is base_model.classifier
    assert extend_model(base_model, holdout_df.limit(0), TINY_TREES) is base_model

    extended_twice.save(spark, workspace.folder("model"))
    assert_same_rows(
        PurchaseModel.load(spark, workspace.folder("model")).score(holdout_df),
        extended_twice.score(holdout_df),
    )
