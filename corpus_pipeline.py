"""Pipeline that turns raw documents into packed training data.

Toxicity filtering runs first so that a toxic document is never kept as the representative of its duplicates.
Document deduplication runs before passage deduplication so that the retained document's text is not removed
as a repeat of its duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import jobs
from tillsight.llm.cluster import stored
from tillsight.llm.corpus import read_table
from tillsight.llm.decontamination import without_contaminated
from tillsight.llm.jaccard import remove_near_duplicates
from tillsight.llm.repeats import deduplicate_passages
from tillsight.llm.toxicity import filter_toxic_docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_toxic_docs(
        docs, jobs.fit_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% Jaccard similarity on five-word shingles)."""
    return remove_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop any document this leaves empty."""
    return deduplicate_passages(docs, min_bytes=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids and position."""
    return jobs.split_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
