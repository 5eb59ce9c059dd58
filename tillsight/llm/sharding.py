"""Stratified sharding that preserves the corpus's source distribution in every shard.

Rows are shuffled by a seeded hash and ranked within their source. Dividing each rank by the source's
row count spreads every source evenly over [0, 1), so any contiguous range of rows sorted by that fraction
contains the sources in proportion. The sorted rows are then split into shards of equal row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.cluster import stored
from tillsight.operators.frames import skew_aware_join
from tillsight.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    shard_count: int = 16,
    stratum: str = "source",
    id_column: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard), overwriting columns with those names.

    Shard sizes differ by at most one row, and the result is independent of input partitioning. Null is
    treated as its own stratum. Every row gets a unique slot, even with a null or duplicate id; ties are
    broken by the other columns. If there are fewer rows than shards, some shards are empty.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive")
    hashed_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), stratum).alias("group"),
        _hash_to_unit_interval(F.xxhash64(F.lit(seed), stratum, id_column)).alias(
            "fraction"
        ),
    )
    # Add a per-source offset so that many small sources do not cluster at the same fraction.
    fractional_rank = (F.col("rank") + _hash_to_unit_interval(F.col("group"))) / F.col(
        "total"
    )
    interleaved_df = _rank_within_group(hashed_df).select(
        "row", F.lit(0).alias("group"), fractional_rank.alias("fraction")
    )
    return (
        _rank_within_group(stored(interleaved_df))
        .withColumn("shard", F.expr(f"rank * {shard_count} div total"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * total + {shard_count - 1}) div {shard_count}"),
        )
        .select("row.*", F.col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _rank_within_group(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` within each ``group``, and the group's row count as ``total``.

    Fractions are uniformly distributed, so equal slices of [0, 1) spread even the largest group across all tasks.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("slice", F.floor(F.col("fraction") * num_slices))
    group_window = Window.partitionBy("group")
    slice_offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    slice_counts_df = df.groupBy("group", "slice").count()
    offsets_df = slice_counts_df.select(
        "group",
        "slice",
        slice_offset.alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )
    slice_window = Window.partitionBy("group", "slice").orderBy(
        "fraction", F.xxhash64(F.to_json("row"))
    )
    ranked_df = df.withColumn("rank", F.row_number().over(slice_window) - 1)
    return skew_aware_join(ranked_df, offsets_df, ["group", "slice"]).withColumn(
        "rank", F.col("before") + F.col("rank")
    )
