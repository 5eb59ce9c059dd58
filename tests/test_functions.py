"""Unit tests for column expressions."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.encoding import (
    bucketize,
    one_hot_column_names,
    one_hot,
    ternary,
    to_pence,
)
from tillsight.functions.parsing import csv_fields, parse_digits, parse_time
from tillsight.functions.randomness import random_fraction
from tillsight.functions.statistics import correct_prior
from tillsight.functions.times import days_since
from tillsight.operators.frames import create_small_df


def apply_column_function(spark, column_fn, data_type, values):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_to_pence_is_exact(spark):
    amounts = [Decimal("19.99"), Decimal("0.00"), Decimal("9999999999.99"), None]
    assert apply_column_function(spark, to_pence, "decimal(12,2)", amounts) == [
        1999,
        0,
        999_999_999_999,
        None,
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        "2016-10-16 00:30:00.5": datetime(2016, 10, 16, 0, 30, 0, 500_000),
    }
    # Synthetic inputs: out-of-range, incomplete or whitespace-padded timestamps.
    invalid = [
        "2017-02-29 00:00:00",
        "2017-01-01 00:00:60",
        "2017-01-01",
        "2017-01-01T00:00:00",
        " 2017-01-01 00:00:00",
    ]
    invalid += ["\\N", ""]
    assert apply_column_function(spark, parse_time, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_digits_returns_null_for_overflow_and_non_digits(spark):
    inputs = ["007", "2147483647", "2147483648", "-1", "1.0", " 1", "٣"]
    assert apply_column_function(
        spark, lambda col: parse_digits(col, "int"), "string", inputs
    ) == [7, 2**31 - 1, *[None] * 5]


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ] + [['",' * 50_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply_column_function(
            spark, csv_fields, "string", buffer.getvalue().splitlines()
        )
        == records
    )
    assert (
        apply_column_function(spark, csv_fields, "string", ['a,"b', 'a"b,c', '"a"b'])
        == [None] * 3
    )


def test_days_since_rounds_down(spark):
    end_of_day = datetime(2017, 2, 1, 23, 59, 59, 999_999)
    timestamps = [
        datetime(2016, 12, 1),
        datetime(2017, 1, 31, 12),
        datetime(2017, 2, 1),
        end_of_day,
    ]
    assert apply_column_function(
        spark,
        lambda col: days_since(col, date(2017, 2, 1)),
        "timestamp_ntz",
        timestamps,
    ) == [-62, -1, 0, 0]


def test_encodings(spark):
    assert apply_column_function(spark, ternary, "boolean", [True, False, None]) == [
        1,
        -1,
        0,
    ]
    buckets = apply_column_function(
        spark,
        lambda col: bucketize(col, (1910, 2010)),
        "int",
        [1909, 1910, 2009, 2010, None],
    )
    assert buckets == ["before_1910", "1910_to_2009", "1910_to_2009", "from_2010", None]
    flags = apply_column_function(
        spark,
        lambda col: F.array(*one_hot(col, "c", ["UK"]).values()),
        "string",
        ["UK", "uk", None],
    )
    assert flags == [[True, False], [False, True], [False, True]]


def test_one_hot_rejects_column_name_collisions():
    with pytest.raises(ValueError, match="share a column name"):
        one_hot_column_names("country", ["UK", "uk"])


def test_prior_correction(spark):
    scores = [0, 0.5, 0.9, 1]
    corrected = apply_column_function(
        spark,
        lambda col: correct_prior(col, true_prior=0.02, sampled_prior=0.5),
        "double",
        scores,
    )
    assert corrected == pytest.approx([0, 0.02, 0.155172, 1], abs=1e-6)


def test_random_fraction_is_uniform_and_independent_across_purposes(spark):
    samples_df = spark.range(50_000).withColumns(
        {purpose: random_fraction(42, purpose, "id") for purpose in "ab"}
    )
    mean, variance, *correlations = samples_df.agg(
        F.avg("a"), F.variance("a"), F.corr("a", "b"), F.corr("a", "id")
    ).first()
    assert (mean, variance) == pytest.approx((1 / 2, 1 / 12), abs=0.005)
    assert correlations == pytest.approx([0, 0], abs=0.02)
