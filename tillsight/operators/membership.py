"""Split a wide Parquet table by key membership without shuffling its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.frames import broadcast_if_small
from tillsight.session import checkpoint_dataframe

_BLOCK_COLS = ["_file", "_block"]
_WORDS_PER_BLOCK = 16
# Bitmaps for this many blocks (400 million rows) take about 80 MB. Above that, use a shuffle join.
_BROADCAST_BLOCKS = 400_000


def split_by_membership(
    parquet_df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matched and unmatched rows of ``parquet_df``, joining on all columns of ``keys``.

    ``parquet_df`` must be read directly from Parquet files. Only its key columns go through the semi join.
    Matches are stored in bitmaps with one bit per row, which are joined back by file and row index.
    """
    indexed_df = parquet_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        f"_metadata.row_index div {64 * _WORDS_PER_BLOCK} AS _block",
        f"int(_metadata.row_index % {64 * _WORDS_PER_BLOCK}) AS _bit",
    )
    words = (
        F.expr(f"bit_or(if(_bit div 64 = {n}, shiftleft(1L, _bit % 64), 0L))")
        for n in range(_WORDS_PER_BLOCK)
    )
    bitmaps = (
        indexed_df.join(keys, keys.columns, "left_semi")
        .groupBy(*_BLOCK_COLS)
        .agg(F.array(*words).alias("_words"))
    )
    joined_df = indexed_df.join(
        broadcast_if_small(checkpoint_dataframe(bitmaps), _BROADCAST_BLOCKS),
        _BLOCK_COLS,
        "left",
    )
    is_member = F.expr("getbit(_words[int(_bit div 64)], _bit % 64) <=> 1")
    return joined_df.filter(is_member).select(*parquet_df.columns), joined_df.filter(
        ~is_member
    ).select(*parquet_df.columns)
