"""Demographic features, with imputed values for customers who have no account record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import UNKNOWN
from tillsight.functions.encoding import ternary, text_or_default
from tillsight.operators.totals import quantile, value_ranks


def median_birth_year(customers: DataFrame, train_pairs: DataFrame) -> int | None:
    """Return the exact median birth year of distinct training customers, truncated to int, or None if all are null."""
    train_customers = customers.join(
        train_pairs.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    ranks = value_ranks(
        train_customers,
        [],
        "year_of_birth",
        gauge=customers.select("year_of_birth").distinct(),
    )
    return ranks.agg(quantile("year_of_birth", 0.5).cast("int")).first()[0]


def prepare_accounts(customers: DataFrame) -> DataFrame:
    """Set ``new_customer`` to False, so that a null after a left join identifies a new customer."""
    return customers.withColumn("new_customer", F.lit(False))


def with_account(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the raw customer attributes and flag unmatched rows as ``new_customer``."""
    return df.join(prepare_accounts(customers), "customer_id", "left").fillna(
        {"new_customer": True}
    )


def fill_demographics(df: DataFrame, median_year: int | None) -> DataFrame:
    """Fill nulls after the accounts join and encode ``is_female`` as 1, -1, or 0 for unknown."""
    return df.withColumns(
        {
            "new_customer": F.coalesce("new_customer", F.lit(True)),
            "is_female": ternary(F.col("is_female")),
            "year_of_birth": fill_birth_year(median_year),
            "is_premier": F.coalesce("is_premier", F.lit(False)),
            "country": text_or_default(F.col("country"), UNKNOWN),
        }
    )


def fill_birth_year(median_year: int | None) -> Column:
    return F.coalesce("year_of_birth", F.lit(median_year).cast("int"))


def build_customer_profiles(
    customers: DataFrame, train_pairs: DataFrame, other_pairs: DataFrame
) -> DataFrame:
    """Build one imputed profile per customer in either set. Imputation is fitted on ``train_pairs`` only."""
    customer_ids = (
        train_pairs.select("customer_id")
        .union(other_pairs.select("customer_id"))
        .distinct()
    )
    profiles = fill_demographics(
        with_account(customer_ids, customers), median_birth_year(customers, train_pairs)
    )
    return profiles.select(
        "customer_id",
        "new_customer",
        "is_female",
        "year_of_birth",
        "is_premier",
        "country",
    )
