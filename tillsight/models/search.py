"""Resumable random search over boosted-tree hyperparameters (Bergstra and Bengio, 2012)."""

import hashlib
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import SEED
from tillsight.models.datasets import FoldStore
from tillsight.models.experiments import cross_validate, holdouts_of
from tillsight.models.learners import BoostedTrees
from tillsight.models.training import TrainingRecipe
from tillsight.operators.features import IMPROVED, SPLIT_COL, FeatureSet
from tillsight.operators.frames import union_with_tag
from tillsight.session import run_concurrently, once
from tillsight.sources.store import StoredTable, Workspace

TRIAL_COUNT = 100
LEADERBOARD_SIZE = 10

# Candidate values for each ``BoostedTrees`` hyperparameter.
SEARCH_GRID = {
    "learning_rate": (0.01, 0.1, 0.3, 0.8),
    "max_depth": (2, 6, 10, 20),
    "subsample": (0.8, 1.0),
    "tree_count": (100, 500, 1000),
    "min_split_gain": (0.0, 0.0001, 0.001, 0.01),
    "min_leaf_share": (0.001, 0.005, 0.02, 0.05),
}
# Undersampling gives almost the same ranking quality as the full dataset and trains many times faster.
SEARCH_RECIPE = TrainingRecipe(resampler="undersample")

_MAX_CONCURRENT_TRIALS = 3
_MAIN_HYPERPARAMETER_TYPES = {
    "learning_rate": "double",
    "max_depth": "int",
    "subsample": "double",
    "tree_count": "int",
}


def sample_hyperparameters(
    grid: Mapping[str, Sequence], count: int, seed: int = SEED
) -> list[BoostedTrees]:
    """Sample up to ``count`` distinct configurations. A larger count only extends the list, so searches can resume."""
    choices = {name: sorted(set(values)) for name, values in sorted(grid.items())}
    rng, sampled = random.Random(seed), {}
    while len(sampled) < min(count, math.prod(map(len, choices.values()))):
        sampled[
            BoostedTrees(
                **{name: rng.choice(values) for name, values in choices.items()}
            )
        ] = None
    return list(sampled)


def random_search(
    folds: FoldStore,
    workspace: Workspace,
    grid: Mapping[str, Sequence] = SEARCH_GRID,
    trial_count: int = TRIAL_COUNT,
    resume: bool = False,
    recipe: TrainingRecipe = SEARCH_RECIPE,
    feature_set: FeatureSet = IMPROVED,
    trial_rows: int | None = None,
) -> DataFrame:
    """Cross-validate ``recipe`` with each sampled configuration that has no saved result, and return all trials.

    Each trial is saved on completion with its hyperparameters, fold metrics and run times.
    ``resume`` requires saved trials to exist, so that a mistyped path does not start a new search.
    ``trial_rows`` limits every split to its first N pairs, for a quick initial search.
    """
    candidates = {
        f"trial_{index}": params
        for index, params in enumerate(
            sample_hyperparameters(grid, trial_count, recipe.seed)
        )
    }
    runner = _TrialRunner(folds, workspace, recipe, feature_set, trial_rows)
    config_matches = [
        runner.is_stored(name, params)
        for name, params in candidates.items()
        if runner.table(name).latest()
    ]
    if resume and not config_matches:
        raise FileNotFoundError(f"No finished trial is stored in {workspace.path}")
    if not all(config_matches):
        raise ValueError(
            f"The trials in {workspace.path} belong to a search with another grid, seed or data"
        )
    return runner.run(candidates)


def cross_validate_candidates(
    folds: FoldStore, workspace: Workspace, candidates: Sequence[BoostedTrees]
) -> DataFrame:
    """Cross-validate distinct configurations, numbered in order, reusing results saved by any earlier run."""
    candidates_by_name = {
        f"trial_{hashlib.sha256(repr(params).encode()).hexdigest()[:16]}": params
        for params in candidates
    }
    return _TrialRunner(folds, workspace, SEARCH_RECIPE, IMPROVED, trial_rows=None).run(
        candidates_by_name
    )


class _TrialRunner:
    """Cross-validates one recipe with different hyperparameters, saving each trial by name on completion."""

    def __init__(
        self,
        folds: FoldStore,
        workspace: Workspace,
        recipe: TrainingRecipe,
        feature_set: FeatureSet,
        trial_rows: int | None,
    ):
        self._workspace, self._recipe = workspace, recipe
        self._data = [folds.origin, asdict(feature_set), trial_rows]
        self._holdouts = once(
            lambda: holdouts_of(folds.datasets(feature_set), trial_rows)
        )

    def table(self, name: str) -> StoredTable:
        return self._workspace.table(f"{name}/result")

    def is_stored(self, name: str, params: BoostedTrees) -> bool:
        return self.table(name).is_current(
            [self._data, replace(self._recipe, learner=params)]
        )

    def run(self, candidates: Mapping[str, BoostedTrees]) -> DataFrame:
        actions = [
            partial(self._ensure, name, params) for name, params in candidates.items()
        ]
        return union_with_tag(
            dict(
                enumerate(
                    run_concurrently(
                        self._workspace.spark, actions, _MAX_CONCURRENT_TRIALS
                    )
                )
            ),
            "trial_no",
        )

    def _ensure(self, name: str, params: BoostedTrees) -> DataFrame:
        recipe = replace(self._recipe, learner=params)

        def run_trial() -> DataFrame:
            return _with_hyperparameters(
                cross_validate(self._holdouts(), recipe, self._workspace.child(name)),
                params,
            )

        return self.table(name).ensure(run_trial, made_with=[self._data, recipe])


def get_fold_results(trials: DataFrame) -> DataFrame:
    """Return one row per trial and fold, with training metrics, validation metrics and run time."""
    counts = {
        "train_pairs": _value_for_split("train", "pair_count"),
        "valid_pairs": _value_for_split("valid", "pair_count"),
        "valid_positives": _value_for_split("valid", "positive_count"),
    }
    metrics = counts | _ranking_metrics() | {"seconds": F.col("seconds")}
    by_fold = trials.groupBy(
        "trial_no", "fold", *_MAIN_HYPERPARAMETER_TYPES, "other_settings"
    )
    return by_fold.agg(*(F.max(metric).alias(name) for name, metric in metrics.items()))


def build_leaderboard(trials: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top trials by validation mean average precision, with fold means rounded to four decimals."""
    means = {name: F.avg(metric) for name, metric in _ranking_metrics().items()}
    trial_cols = ["trial_no", *_MAIN_HYPERPARAMETER_TYPES, "other_settings"]
    sort_order = [F.desc("valid_mean_ap"), "trial_no"]
    return (
        trials.groupBy(*trial_cols)
        .agg(
            *(mean.alias(name) for name, mean in means.items()),
            F.round(F.avg("seconds")).alias("fold_seconds"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            *trial_cols,
            *(F.round(name, 4).alias(name) for name in means),
            F.col("fold_seconds").cast("int"),
        )
    )


def _value_for_split(split: str, column: str) -> Column:
    return F.when(F.col(SPLIT_COL) == split, F.col(column))


def _ranking_metrics() -> dict[str, Column]:
    metrics = ("mean_ap", "avg_precision")
    return {
        f"{split}_{metric}": _value_for_split(split, metric)
        for metric in metrics
        for split in ("train", "valid")
    }


def _with_hyperparameters(metrics: DataFrame, params: BoostedTrees) -> DataFrame:
    param_values = asdict(params)
    main_cols = [
        F.lit(param_values.pop(name)).cast(data_type).alias(name)
        for name, data_type in _MAIN_HYPERPARAMETER_TYPES.items()
    ]
    other_params = ", ".join(f"{name}={value}" for name, value in param_values.items())
    return metrics.select(*main_cols, F.lit(other_params).alias("other_settings"), "*")
