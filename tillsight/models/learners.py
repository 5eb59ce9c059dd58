"""Hyperparameter configurations for tree ensembles, used to build MLlib estimators."""

from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tillsight.defaults import SEED

# MLlib's default of 32 bins per feature is too coarse for prices and popularity.
_MAX_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log-loss (Friedman, 2001).

    ``subsample`` is the fraction of rows per tree and ``column_subsample`` the fraction of features per
    node. MLlib has no L1 or L2 penalty, so regularisation comes from ``min_split_gain`` and
    ``min_leaf_share``, the minimum fraction of training rows in a leaf.
    """

    tree_count: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    column_subsample: float = 1.0
    min_split_gain: float = 0.0
    min_leaf_share: float = 0.0
    seed: int = SEED

    def with_trees(self, tree_count: int) -> "BoostedTrees":
        """Return a copy with ``tree_count`` trees, raising the learning rate (up to 0.1) to offset fewer trees."""
        scaled_rate = min(self.learning_rate * self.tree_count / tree_count, 0.1)
        return replace(
            self,
            tree_count=tree_count,
            learning_rate=max(self.learning_rate, scaled_rate),
        )

    def estimator(self) -> Estimator:
        return GBTClassifier(**self.mllib_settings())

    def mllib_settings(self) -> dict:
        return {
            "maxIter": self.tree_count,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": (
                "all" if self.column_subsample == 1 else str(self.column_subsample)
            ),
            "minInfoGain": self.min_split_gain,
            "minWeightFractionPerNode": self.min_leaf_share,
            "maxBins": _MAX_BINS,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class Forest:
    """An ensemble of deep trees that consider a random subset of features at each node.

    With ``bootstrap``, each tree trains on rows sampled with replacement, as in a random forest (Breiman, 2001).
    Without it, each tree trains on all rows, as in extra trees (Geurts et al., 2006), except that MLlib
    picks a feature's best threshold rather than a random one.
    """

    tree_count: int = 100
    max_depth: int = 20
    bootstrap: bool = True
    min_leaf_rows: int = 1
    seed: int = SEED

    def with_trees(self, tree_count: int) -> "Forest":
        return replace(self, tree_count=tree_count)

    def estimator(self) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            bootstrap=self.bootstrap,
            featureSubsetStrategy="sqrt",
            # Cache each row's node ID to avoid sending the partial trees to executors on every pass.
            cacheNodeIds=True,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=_MAX_BINS,
            seed=self.seed,
        )


# Any MLlib classifier with a probability column can be used in place of the learners above.
Learner = BoostedTrees | Forest | Estimator


def as_estimator(learner: Learner) -> Estimator:
    return learner.copy() if isinstance(learner, Estimator) else learner.estimator()


# For undersampled data. Trees this deep need large leaves, or they overfit and become poorly calibrated.
# min_leaf_share was selected by cross-validation on the training labels.
FINAL_TREES = BoostedTrees(
    tree_count=1_000,
    max_depth=10,
    learning_rate=0.01,
    subsample=0.8,
    min_leaf_share=0.05,
)
# For oversampled data.
SUBMISSION_TREES = BoostedTrees(
    tree_count=2_000,
    max_depth=6,
    learning_rate=0.01,
    subsample=0.8,
    column_subsample=0.8,
)

COMPARED_LEARNERS = {
    "boosted_trees": BoostedTrees(),
    "gradient_boosting": BoostedTrees(max_depth=3, learning_rate=0.1),
    "random_forest": Forest(),
    "extra_trees": Forest(bootstrap=False),
}
