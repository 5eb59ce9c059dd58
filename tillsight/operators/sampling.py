"""Exact-size sampling that is reproducible regardless of row order or partitioning.

``key_cols`` must uniquely identify a row. None of these functions sorts or shuffles the whole input.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import PAIR_KEY, SEED
from tillsight.functions.randomness import RANDOM_BITS, random_below, random_bits
from tillsight.functions.times import timestamp_literal
from tillsight.operators.totals import (
    WindowTotal,
    get_min_slice_rows,
    with_row_number,
    with_window_totals,
)
from tillsight.session import checkpoint_dataframe, get_shuffle_partitions

_RADIX_BITS = 10
_NUM_PROBES = 256


def generate_draw_numbers(df: DataFrame, num_draws: int, output_col: str) -> DataFrame:
    """Generate a distributed range from 1 to ``num_draws`` in the Spark session of ``df``."""
    spark = df.sparkSession
    return spark.range(
        1, num_draws + 1, numPartitions=get_shuffle_partitions(spark)
    ).toDF(output_col)


def exact_sample_predicate(
    df: DataFrame, size: int, seed: int = SEED, key_cols: Sequence[str] = PAIR_KEY
) -> Column:
    """Return a predicate matching exactly ``size`` uniformly sampled rows, or all rows if there are fewer.

    Each row gets a random sort key and the lowest keys are selected. The threshold key is found by
    radix selection over small histograms, each of which reduces the candidates about a thousandfold.
    """
    if size < 1:
        return F.lit(False)
    sort_key = _random_sort_key(seed, key_cols)
    random_value = F.col("ticket.number")
    candidates = df.select(sort_key.alias("ticket"))
    remaining = size
    for shift in range(RANDOM_BITS - _RADIX_BITS, -1, -_RADIX_BITS):
        prefix = F.shiftright(random_value, shift)
        for bucket, count in sorted(candidates.groupBy(prefix).count().collect()):
            if remaining <= count:
                break
            remaining -= count
        else:
            return F.lit(True)
        candidates = candidates.filter(prefix == bucket)
        if count <= get_min_slice_rows(df.sparkSession):
            break
    threshold = (
        candidates.orderBy("ticket").limit(remaining).agg(F.max("ticket")).first()[0]
    )
    return sort_key <= _struct_literal(threshold, candidates.schema["ticket"].dataType)


def sample_without_replacement(
    df: DataFrame, size: int, seed: int = SEED, key_cols: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Sample ``size`` distinct rows, or all rows if there are fewer, numbered by ``draw_no`` in random order."""
    sampled_df = checkpoint_dataframe(
        df.filter(exact_sample_predicate(df, size, seed, key_cols))
    )
    return with_row_number(
        sampled_df, [], [_random_sort_key(seed, key_cols)], "draw_no"
    ).select("draw_no", *df.columns)


def sample_with_replacement(
    df: DataFrame, size: int, seed: int = SEED, key_cols: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return ``size`` independent uniform draws, numbered by ``draw_no``. Empty input returns no rows.

    Each draw picks a random index below the row count. All that matters is which draws share an
    index, so the distinct indices are mapped to a sample without replacement. This avoids
    assigning row numbers to the full table.
    """
    row_count = df.count()
    draws = generate_draw_numbers(df, size if row_count else 0, "draw_no")
    draws = draws.withColumn(
        "seat", random_below(max(row_count, 1), seed, "seat", "draw_no")
    )
    index_ranks = with_window_totals(
        draws.select("seat"),
        [],
        [F.col("seat")],
        [WindowTotal("holder", F.lit(1), running=True)],
        combine=lambda indices: indices.distinct(),
    )
    # The complemented seed keeps this sample independent of one drawn without replacement.
    sampled_df = sample_without_replacement(
        df, size, ~seed, key_cols
    ).withColumnRenamed("draw_no", "holder")
    return draws.join(index_ranks.join(sampled_df, "holder"), "seat").select(
        "draw_no", *df.columns
    )


def limit_by_key(
    df: DataFrame, size: int, key_cols: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return the ``size`` rows with the lowest keys, numbered by ``row_no``.

    A plain ``orderBy().limit()`` would send ``size`` rows from every partition to one task. Instead,
    a sparse sample gives an upper bound on the cutoff key, and only rows up to it are numbered.
    """
    sort_key = F.struct(*key_cols)
    target_rows = 2 * max(size, _NUM_PROBES)
    while True:
        probes = (
            df.select(sort_key.alias("key"))
            .sample(_NUM_PROBES / target_rows, SEED)
            .orderBy("key")
            .limit(_NUM_PROBES)
        )
        probe_rows = probes.collect()
        if len(probe_rows) < _NUM_PROBES:
            candidates = df
            break
        bound = probe_rows[-1].key
        # The leading-column predicate is redundant, but it is the only one pushed down to the scan.
        candidates = df.filter(
            (F.col(key_cols[0]) <= bound[0])
            & (sort_key <= _struct_literal(bound, probes.schema[0].dataType))
        )
        if candidates.count() >= size:
            break
        target_rows *= 2
    numbered_df = with_row_number(
        candidates, [], [F.col(name) for name in key_cols], "row_no"
    )
    return numbered_df.filter(F.col("row_no") <= size).select("row_no", *df.columns)


def _random_sort_key(seed: int, key_cols: Sequence[str]) -> Column:
    return F.struct(random_bits(seed, "ticket", *key_cols).alias("number"), *key_cols)


def _struct_literal(values: Sequence, data_type) -> Column:
    literals = (
        timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)
        for value in values
    )
    return F.struct(*literals).cast(data_type.simpleString())
