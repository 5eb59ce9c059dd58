"""Ground-truth labels derived from purchases in the outcome period."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CUTOFF, LABEL, PAIR_KEY
from tillsight.operators.cleaning import get_outcome_purchases


def with_outcome(
    pairs: DataFrame, purchases: DataFrame, cutoff: date | datetime = CUTOFF
) -> DataFrame:
    """Add the ``purchased`` label: whether the pair has at least one purchase at or after ``cutoff``."""
    positive_pairs = (
        get_outcome_purchases(purchases, cutoff)
        .select(*PAIR_KEY)
        .distinct()
        .withColumn(LABEL, F.lit(True))
    )
    return pairs.join(positive_pairs, PAIR_KEY, "left").fillna({LABEL: False})


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``score`` is in [0, 1], dropping null and NaN scores."""
    return scores.filter(F.col("score").between(0, 1))
