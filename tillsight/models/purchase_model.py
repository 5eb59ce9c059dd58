"""A trained purchase model with the input features, scaling and class priors needed for scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.statistics import correct_prior, share_of_group_total
from tillsight.models.ensembles import build_margin_sql
from tillsight.models.learners import BoostedTrees
from tillsight.operators.frames import create_small_df
from tillsight.operators.scaling import Scaling, inputs_as_array, inputs_as_doubles
from tillsight.sources.store import Version, VersionedFolder

VECTOR_COL = "_inputs"
PROBABILITY_COL = "_probability"

# Compiling trees to SQL takes a second or two, so it only pays off with at least this many pairs.
MIN_PAIRS_TO_COMPILE = 1_000_000


@dataclass(frozen=True)
class PurchaseModel:
    """A trained purchase classifier and its scoring metadata.

    ``true_prior`` and ``sampled_prior`` are the positive class rates before and after rebalancing.
    ``extensions`` are regression ensembles added after initial training, each paired with the weight
    of its contribution to the log-odds. ``settings`` holds the classifier's hyperparameters if it is
    a boosted tree model. ``source_size`` is the training row count before rebalancing.
    """

    classifier: Model
    inputs: Sequence[str]
    true_prior: float
    sampled_prior: float
    scaling: Scaling | None = None
    extensions: Sequence[tuple[Model, float]] = ()
    settings: BoostedTrees | None = None
    source_size: int = 0

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the uncorrected ``raw_score`` and prior-corrected ``purchase_probability`` columns."""
        return self.score_prepared(self.prepare(features_df))

    def prepare(self, features_df: DataFrame) -> DataFrame:
        """Validate that all input columns are present and apply the training-time scaling, if any."""
        missing_cols = [name for name in self.inputs if name not in features_df.columns]
        if missing_cols:
            raise ValueError(
                f"The features lack these inputs of the model: {missing_cols}"
            )
        return self.scaling.apply(features_df) if self.scaling else features_df

    def score_prepared(self, df: DataFrame) -> DataFrame:
        """Score rows that are already scaled, such as the model's training data."""
        scored_df = (
            self._scored_by_sql(df)
            if self.source_size >= MIN_PAIRS_TO_COMPILE
            else None
        )
        if scored_df is None:
            scored_df = self._scored_by_mllib(df)
        probability = self.corrected(F.col("raw_score"))
        return scored_df.select(
            *df.columns, "raw_score", probability.alias("purchase_probability")
        )

    def _scored_by_mllib(self, df: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(with_feature_vector(df, self.inputs))
        scored_df = scored_df.select(
            *df.columns,
            VECTOR_COL,
            vector_to_array(F.col(PROBABILITY_COL))[1].alias("raw_score"),
        )
        for extension, weight in self.extensions:
            adjusted = _adjust_score(weight * F.col(extension.getPredictionCol()))
            scored_df = (
                extension.transform(scored_df)
                .withColumn("raw_score", adjusted)
                .drop(extension.getPredictionCol())
            )
        return scored_df

    def _scored_by_sql(self, df: DataFrame) -> DataFrame | None:
        """Compute the same scores as MLlib in SQL, without building a feature vector per row.

        Return None if the model cannot be compiled to SQL.
        """
        input_cols = [f"_input_{index}" for index in range(len(self.inputs))]
        stages = [self.classifier, *(extension for extension, _ in self.extensions)]
        margins = {
            f"_margin_{index}": build_margin_sql(stage, input_cols)
            for index, stage in enumerate(stages)
        }
        if None in margins.values():
            return None
        scored_df = (
            df.withColumns(dict(zip(input_cols, inputs_as_doubles(self.inputs))))
            .select(
                *df.columns, *(F.expr(sql).alias(name) for name, sql in margins.items())
            )
            .withColumn("raw_score", 1 / (1 + F.exp(-2 * F.col("_margin_0"))))
        )
        for stage_index, (_, weight) in enumerate(self.extensions, 1):
            scored_df = scored_df.withColumn(
                "raw_score", _adjust_score(weight * F.col(f"_margin_{stage_index}"))
            )
        return scored_df

    def corrected(self, score: Column) -> Column:
        """Convert a raw score to a probability under the true class prior."""
        if self.true_prior == self.sampled_prior:
            return score
        return correct_prior(
            score, true_prior=self.true_prior, sampled_prior=self.sampled_prior
        )

    def save(
        self, spark: SparkSession, folder: str, made_with: Any = None, **remarks: Any
    ) -> None:
        """Save the model as a new version in ``folder``, adding ``remarks`` to its metadata."""
        metadata = {
            "inputs": list(self.inputs),
            "true_prior": self.true_prior,
            "sampled_prior": self.sampled_prior,
            "scaling": self.scaling and self.scaling.moments,
            "extension_weights": [weight for _, weight in self.extensions],
            "settings": self.settings and asdict(self.settings),
            "source_size": self.source_size,
            "made_with": made_with,
            **remarks,
        }
        pipeline_model = PipelineModel(
            [self.classifier, *(extension for extension, _ in self.extensions)]
        )
        VersionedFolder(spark, folder).add(
            pipeline_model.write().session(spark).save, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PurchaseModel":
        """Load the latest complete model version from ``folder``."""
        return cls.of_version(VersionedFolder(spark, folder).require("model"))

    @classmethod
    def of_version(cls, version: Version) -> "PurchaseModel":
        metadata = version.notes
        classifier, *extensions = PipelineModel.load(version.path).stages
        return cls(
            classifier,
            metadata["inputs"],
            metadata["true_prior"],
            metadata["sampled_prior"],
            metadata["scaling"] and Scaling(metadata["scaling"]),
            list(zip(extensions, metadata["extension_weights"])),
            metadata.get("settings") and BoostedTrees(**metadata["settings"]),
            metadata.get("source_size", 0),
        )


def _adjust_score(log_odds_delta: Column) -> Column:
    score = F.col("raw_score")
    odds_factor = F.exp(log_odds_delta)
    return score * odds_factor / (score * odds_factor + (1 - score))


def with_feature_vector(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Assemble ``inputs`` into a vector column. Nulls become 0 because MLlib trees do not support missing values."""
    return df.withColumn(VECTOR_COL, array_to_vector(inputs_as_array(inputs)))


def count_feature_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's split count, share of all splits and rank for the tree model in ``folder``."""
    version = VersionedFolder(spark, folder).require("model")
    feature_names_df = create_small_df(
        spark,
        enumerate(version.notes["inputs"]),
        "featureIndex int, feature_name string",
    )
    split_counts_df = (
        spark.read.parquet(f"{version.path}/stages/*/data")
        .filter(F.col("nodeData.leftChild") >= 0)
        .groupBy("nodeData.split.featureIndex")
        .agg(F.count("*").alias("split_count"))
    )
    return (
        feature_names_df.join(split_counts_df, "featureIndex", "left")
        .fillna(0)
        .select(
            "feature_name",
            "split_count",
            F.coalesce(share_of_group_total("split_count"), F.lit(0.0)).alias(
                "split_share"
            ),
            F.row_number()
            .over(Window.orderBy(F.desc("split_count"), "feature_name"))
            .alias("place"),
        )
    )
