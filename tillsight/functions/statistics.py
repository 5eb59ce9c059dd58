"""Statistical expressions that safely handle empty, single-row and constant input."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_ZERO_TOLERANCE = 1e-9


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_of_group_total(count_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for bounded-size summaries, not fact tables."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def stddev_or_null(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation, or null if there are fewer than two distinct values.

    Comparing min and max detects constant input exactly, whereas floating-point error can give it
    a tiny positive standard deviation.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value))


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point error and negative zero with 0."""
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return ``(value - mean) / stddev``, or null if ``stddev`` is null or 0."""
    return snap_to_zero(F.try_divide(value - mean, stddev))


def log_popularity(buyer_count: Column, customer_count: Column) -> Column:
    """Return log10 of the fraction of customers who purchased, with add-one smoothing of the buyer count."""
    return F.log10(F.try_divide(buyer_count + 1, customer_count))


def correct_prior(
    score: Column, *, true_prior: Column | float, sampled_prior: Column | float
) -> Column:
    """Recalibrate a probability from the training class prior to the true prior using Bayes' rule.

    The priors are the purchase rates before and after rebalancing. The correction is monotonically
    increasing in the score, so it preserves rankings.
    """
    positive_weight = F.try_divide(score * true_prior, F.lit(sampled_prior))
    negative_weight = F.try_divide(
        (1 - score) * (1 - true_prior), F.lit(1 - sampled_prior)
    )
    return F.try_divide(positive_weight, positive_weight + negative_weight)
