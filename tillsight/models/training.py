"""Train purchase models and extend them with additional trees."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, SEED
from tillsight.models import boosting
from tillsight.models.learners import BoostedTrees, Learner, as_estimator
from tillsight.models.memory import cached_bytes, held_on_disk, room_in_cache
from tillsight.models.purchase_model import (
    PROBABILITY_COL,
    VECTOR_COL,
    PurchaseModel,
    with_feature_vector,
)
from tillsight.operators import rebalancing
from tillsight.operators.rebalancing import ClassBalance
from tillsight.operators.scaling import Scaling
from tillsight.session import (
    checkpoint_dataframe,
    checkpoint_to_parquet,
    ensure_checkpoint_dir,
)

# Takes the training DataFrame, the feature column names and a seed.
Resampler = Callable[[DataFrame, Sequence[str], int], DataFrame]

RESAMPLERS: dict[str, Resampler | None] = {
    "none": None,
    "oversample": lambda df, _, seed: rebalancing.oversample(df, seed),
    "undersample": lambda df, _, seed: rebalancing.undersample(df, seed),
    "smote": rebalancing.smote,
    "tomek": lambda df, feature_cols, _: rebalancing.remove_tomek_links(
        df, feature_cols
    ),
}

# Every tree level scans all training partitions, so they should be neither tiny nor huge. Between
# these sizes, partition count and partition size both grow with the square root of the row count.
_SMALL_PARTITION_ROWS = 12_000
_LARGE_PARTITION_ROWS = 2_000_000
_TARGET_COL = "_target"
_WEIGHT_COL = "_weight"
# An example's key: its customer-product pair plus a hash of its label and features.
_KEY_COLS = ["_customer", "_product", "_content"]
# Declaring both classes saves MLlib a pass, and keeps two probabilities if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MIN_CURVATURE = 1e-4


@dataclass(frozen=True)
class TrainingRecipe:
    """Training configuration.

    ``resampler`` is a key of ``RESAMPLERS`` or a ``Resampler`` callable. ``scale`` standardises the
    features first, ``drop`` lists features to exclude, and ``positive_weight`` is the class weight for purchases.
    """

    learner: Learner = BoostedTrees()
    resampler: str | Resampler = "none"
    scale: bool = False
    drop: tuple[str, ...] = ()
    positive_weight: float = 1.0
    seed: int = SEED

    def __post_init__(self):
        if isinstance(self.resampler, str) and self.resampler not in RESAMPLERS:
            raise ValueError(
                f"Unknown resampler {self.resampler!r}; choose from {list(RESAMPLERS)}"
            )


@dataclass(frozen=True)
class TrainingSet:
    """Scaled and resampled ``rows`` that can be reused to fit multiple learners.

    ``examples`` holds the same rows, partitioned and sorted for MLlib. ``unarranged`` holds the examples with
    their key columns, before repartitioning. ``source_size`` is the row count before resampling.
    """

    rows: DataFrame
    examples: DataFrame
    size: int
    inputs: Sequence[str]
    true_prior: float
    sampled_prior: float
    scaling: Scaling | None
    source_size: int
    unarranged: DataFrame

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        recipe: TrainingRecipe,
        reused: bool = True,
    ) -> "TrainingSet":
        """Apply the recipe's preprocessing. ``train_df`` is read several times, so it should be materialised.

        Resampled rows are checkpointed. Oversampled data is large and cheap to recompute, so it is
        checkpointed only if ``reused`` is true.
        """
        unknown_cols = set(recipe.drop) - set(feature_cols)
        if unknown_cols:
            raise ValueError(f"Cannot drop {sorted(unknown_cols)}: they are not inputs")
        feature_cols = [name for name in feature_cols if name not in recipe.drop]
        source_balance = sampled_balance = ClassBalance.of(train_df)
        if not source_balance.size:
            raise ValueError("There are no training rows")

        scaling = Scaling.fit(train_df, feature_cols) if recipe.scale else None
        df = scaling.apply(train_df) if scaling else train_df
        resampler = (
            RESAMPLERS[recipe.resampler]
            if isinstance(recipe.resampler, str)
            else recipe.resampler
        )
        if resampler:
            df = resampler(df, feature_cols, recipe.seed)
            if reused or recipe.resampler != "oversample":
                df = checkpoint_to_parquet(df)
            sampled_balance = ClassBalance.of(df)

        target = (
            F.col(LABEL)
            .cast("double")
            .alias(_TARGET_COL, metadata=_BINARY_LABEL_METADATA)
        )
        weight = (
            None
            if recipe.positive_weight == 1
            else _class_weight(recipe.positive_weight)
        )
        examples = _to_partitioned_examples(
            df, feature_cols, sampled_balance.size, target, weight
        )
        unarranged = _to_keyed_examples(df, feature_cols, target, weight)
        weighted_positives = sampled_balance.positives * recipe.positive_weight
        sampled_prior = weighted_positives / (
            weighted_positives + sampled_balance.negatives
        )
        return cls(
            df,
            examples,
            sampled_balance.size,
            feature_cols,
            source_balance.prior,
            sampled_prior,
            scaling,
            source_balance.size,
            unarranged,
        )

    def fit(self, learner: Learner) -> PurchaseModel:
        estimator = as_estimator(learner).setProbabilityCol(PROBABILITY_COL)
        params = learner if isinstance(learner, BoostedTrees) else None
        classifier = _fit(
            estimator, params, self.examples, self.size, self.inputs, self.unarranged
        )
        priors = (self.true_prior, self.sampled_prior)
        return PurchaseModel(
            classifier, self.inputs, *priors, self.scaling, (), params, self.source_size
        )


def make_undersampler(*key_cols: str) -> Resampler:
    """Return an undersampler for data with multiple rows per pair, uniquely identified by ``key_cols``."""
    return lambda df, _, seed: rebalancing.undersample(df, seed, key_cols)


def train_model(
    train_df: DataFrame, feature_cols: Sequence[str], recipe: TrainingRecipe
) -> PurchaseModel:
    """Scale and resample the training data according to ``recipe``, then fit a model."""
    return TrainingSet.prepare(train_df, feature_cols, recipe, reused=False).fit(
        recipe.learner
    )


def extend_model(
    model: PurchaseModel,
    new_df: DataFrame,
    params: BoostedTrees,
    shrinkage: float = 0.5,
) -> PurchaseModel:
    """Add trees that correct the model's log-odds on ``new_df``, leaving the existing trees unchanged.

    MLlib cannot warm-start a fitted ensemble. The new trees are therefore boosted on the second
    order expansion of the log-loss around the current scores, as in LogitBoost (Friedman, Hastie
    and Tibshirani, 2000), and ``shrinkage`` scales the resulting Newton step. Purchases are
    weighted to match the model's training class balance, so its priors stay valid.
    """
    size = new_df.count()
    if not size:
        return model
    if not 0 < model.true_prior < 1:
        raise ValueError(
            "A model that was trained on one class only cannot be extended"
        )
    odds_ratio = (model.sampled_prior / (1 - model.sampled_prior)) / (
        model.true_prior / (1 - model.true_prior)
    )
    score = F.col("raw_score")
    curvature = F.greatest(score * (1 - score), F.lit(_MIN_CURVATURE))
    newton_step = ((F.col(LABEL).cast("double") - score) / curvature).alias(_TARGET_COL)
    scored = model.score(new_df)
    weight = curvature * _class_weight(odds_ratio)
    examples = _to_partitioned_examples(scored, model.inputs, size, newton_step, weight)
    unarranged = _to_keyed_examples(scored, model.inputs, newton_step, weight)
    with held_on_disk(unarranged):
        extension = _fit(
            GBTRegressor(**params.mllib_settings()),
            params,
            examples,
            size,
            model.inputs,
            unarranged,
        )
    return replace(model, extensions=[*model.extensions, (extension, shrinkage)])


def _class_weight(positive_weight: float) -> Column:
    return F.when(F.col(LABEL), float(positive_weight)).otherwise(1.0)


def _to_partitioned_examples(
    df: DataFrame,
    feature_cols: Sequence[str],
    size: int,
    target: Column,
    weight: Column | None,
) -> DataFrame:
    return _repartition_deterministically(df, size, _keys(feature_cols)).select(
        *_example_columns(feature_cols, target, weight)
    )


def _to_keyed_examples(
    df: DataFrame, feature_cols: Sequence[str], target: Column, weight: Column | None
) -> DataFrame:
    key_cols = (key.alias(name) for key, name in zip(_keys(feature_cols), _KEY_COLS))
    return df.select(*key_cols, *_example_columns(feature_cols, target, weight))


def _keys(feature_cols: Sequence[str]) -> list[Column]:
    return [*map(F.col, PAIR_KEY), F.xxhash64(LABEL, *feature_cols)]


def _example_columns(
    feature_cols: Sequence[str], target: Column, weight: Column | None
) -> list[Column | str]:
    weight_cols = [] if weight is None else [weight.alias(_WEIGHT_COL)]
    return [*(f"`{name}`" for name in feature_cols), target, *weight_cols]


def _repartition_deterministically(
    df: DataFrame, size: int, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Partition and sort using only the keys and row count, so MLlib's sampling is reproducible on any cluster."""
    num_partitions = math.ceil(
        max(math.sqrt(size / _SMALL_PARTITION_ROWS), size / _LARGE_PARTITION_ROWS)
    )
    return df.repartition(num_partitions, *key_cols[:2]).sortWithinPartitions(*key_cols)


def _sample_by_key(
    unarranged: DataFrame, size: int, draw: boosting.Sampler
) -> DataFrame:
    """Return the small sample ``draw`` would take from the partitioned examples, shuffling and sorting only keys."""
    pair_hash = F.xxhash64(*_KEY_COLS[:2]).alias("_pair")
    row_hash = F.xxhash64(*_KEY_COLS).alias("_identity")
    sampled_keys = checkpoint_dataframe(
        draw(
            _repartition_deterministically(
                unarranged.select(*_KEY_COLS), size, _KEY_COLS
            )
        ).select(pair_hash, row_hash)
    )
    candidates = unarranged.select("*", pair_hash).join(
        F.broadcast(sampled_keys), "_pair", "left_semi"
    )
    return (
        candidates.select("*", row_hash)
        .dropDuplicates(["_identity"])
        .join(F.broadcast(sampled_keys), "_identity")
    )


def _fit(
    estimator: Estimator,
    params: BoostedTrees | None,
    examples: DataFrame,
    size: int,
    feature_cols: Sequence[str],
    unarranged: DataFrame | None = None,
) -> Model:
    """Fit the estimator, persisting the examples only while a fit runs or waits. Lost partitions are recomputed.

    Boosting on a large dataset without subsampling needs no repartitioning, so it reads ``unarranged`` if provided.
    """
    spark = examples.sparkSession
    # Truncating the lineage of a long ensemble requires a checkpoint directory.
    ensure_checkpoint_dir(spark)
    if _WEIGHT_COL in examples.columns:
        estimator.setWeightCol(_WEIGHT_COL)
    estimator.setFeaturesCol(VECTOR_COL).setLabelCol(_TARGET_COL)
    if params is None or not boosting.should_use_binned_boosting(params, size):
        with held_on_disk(examples), room_in_cache(
            spark, cached_bytes(estimator, size, len(feature_cols))
        ):
            return estimator.fit(
                with_feature_vector(examples, feature_cols).drop(*feature_cols)
            )
    with room_in_cache(
        spark, boosting.estimate_cache_bytes(params, size, len(feature_cols))
    ):
        if unarranged is not None and params.subsample == 1:
            return boosting.fit_boosted_trees(
                estimator,
                unarranged,
                size,
                feature_cols,
                partial(_sample_by_key, unarranged, size),
            )
        with held_on_disk(examples):
            return boosting.fit_boosted_trees(estimator, examples, size, feature_cols)
