"""Column expressions that encode raw attributes for models and reports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.defaults import OTHER


def to_pence(pounds: Column) -> Column:
    """Convert a decimal amount in pounds to exact integer pence, e.g. 19.99 to 1999."""
    return (pounds * 100).cast("bigint")


def text_or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``, preserving case and whitespace in other values."""
    return F.when(text != "", text).otherwise(default)


def ternary(flag: Column) -> Column:
    """Encode a nullable boolean as 1 (true), -1 (false) or 0 (null)."""
    return F.when(flag, 1).when(~flag, -1).otherwise(0)


def gender(is_female: Column) -> Column:
    """Map the flag to 'female' or 'male', preserving nulls."""
    return F.when(is_female, "female").when(~is_female, "male")


def collapse_categories(column: Column, categories: Sequence[str]) -> Column:
    """Replace values not in ``categories`` with 'Other'."""
    return F.when(column.isin(*categories), column).otherwise(OTHER)


def one_hot_column_names(prefix: str, categories: Sequence[str]) -> dict[str, str]:
    """Map each category and 'Other' to its one-hot column name, e.g. ``country_united_states``."""
    names = {
        value: prefix + "_" + re.sub(r"\W+", "_", value.lower())
        for value in (*categories, OTHER)
    }
    if len(set(names.values())) < len(names):
        raise ValueError(f"Two categories would share a column name: {names}")
    return names


def one_hot(
    column: Column, prefix: str, categories: Sequence[str]
) -> dict[str, Column]:
    """One-hot encode a column with one flag per category plus 'Other', so exactly one is true.

    The output columns depend only on ``categories``, so the schema is consistent across tables.
    """
    collapsed = collapse_categories(column, categories)
    return {
        name: collapsed == value
        for value, name in one_hot_column_names(prefix, categories).items()
    }


def bucketize(value: Column, edges: Sequence[int]) -> Column:
    """Name the range of a whole number: edges 1910, 2010 give before_1910, 1910_to_2009, from_2010."""
    bucket = F.when(value < edges[0], f"before_{edges[0]}")
    for low, high in zip(edges, edges[1:]):
        bucket = bucket.when(value < high, f"{low}_to_{high - 1}")
    return bucket.when(value >= edges[-1], f"from_{edges[-1]}")
