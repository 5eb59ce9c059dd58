"""Corpus table schemas, readers and row keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Broadcast narrow numeric tables with at most this many rows to avoid shuffling the document text.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id_bucket(n_buckets: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_buckets``, so other tools can reproduce the folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_buckets


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


@dataclass(frozen=True)
class Census:
    """Document statistics computed in one pass: total text size and whether ids are unique and non-null."""

    text_bytes: int
    ids_are_keys: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Census":
        text_bytes, ids_are_keys = docs.agg(
            F.sum(F.octet_length("text")), F.count("*") == F.count_distinct("doc_id")
        ).first()
        return cls(text_bytes or 0, ids_are_keys)

    @property
    def row_key(self) -> Column:
        """A non-null numeric key shared only by rows with the same id and text."""
        return (
            F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
            if self.ids_are_keys
            else F.xxhash64("doc_id", "text")
        )
