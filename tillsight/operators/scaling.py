"""Standardisation and numeric casting of model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.statistics import snap_to_zero, stddev_or_null
from tillsight.operators.frames import create_small_df


def inputs_as_doubles(input_cols: Sequence[str]) -> list[Column]:
    """Cast the input columns to doubles, with booleans as 0 or 1 and nulls as 0."""
    return [F.expr(f"coalesce(double(`{name}`), 0D)") for name in input_cols]


def inputs_as_array(input_cols: Sequence[str]) -> Column:
    """Return ``inputs_as_doubles`` as a single array column."""
    return F.array(*inputs_as_doubles(input_cols))


@dataclass(frozen=True)
class Scaling:
    """The mean and sample standard deviation of each input, over its non-null training values.

    MLlib's scaler cannot skip nulls and turns constant inputs into 0. Here nulls are preserved, and
    an input that is constant in training has no standard deviation and becomes null in every row.
    """

    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, input_cols: Sequence[str]) -> "Scaling":
        # One long-format aggregation runs far faster than a hundred per-column aggregates.
        values = train_df.select(
            F.posexplode(F.array(*(F.expr(f"double(`{name}`)") for name in input_cols)))
        )
        stats = {
            index: moments
            for index, *moments in values.groupBy("pos")
            .agg(F.avg("col"), stddev_or_null("col"))
            .collect()
        }
        return cls(
            {
                name: stats.get(index, [None, None])
                for index, name in enumerate(input_cols)
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        def standardise(name: str, mean: float | None, stddev: float | None) -> Column:
            if stddev is None:
                return F.lit(None).cast("double")
            return snap_to_zero((F.col(name).cast("double") - mean) * (1 / stddev))

        return df.withColumns(
            {
                name: standardise(name, *moments)
                for name, moments in self.moments.items()
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return create_small_df(
            spark, rows, "input_name string, mean double, deviation double"
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaling":
        """Load scaling parameters from a DataFrame produced by ``to_frame``."""
        return cls({row.input_name: [row.mean, row.deviation] for row in df.collect()})
