"""Jobs that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    chat,
    decontamination,
    fingerprints,
    jaccard,
    packing,
    repeats,
    sharding,
    toxicity,
    urls,
)
from tillsight.llm.cluster import stored
from tillsight.llm.corpus import doc_id_bucket, read_table
from tillsight.llm.language_model import score_texts, train_language_model
from tillsight.operators.frames import create_small_df

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans on which the loss is computed."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum for 16 shards of equal row count and source mix.

    ``law`` records the balancing strategy, here row count. Adding a shard shifts every shard boundary, so
    ``grown_shard`` is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(stored(doc_metadata), 16)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def split_documents(docs: DataFrame) -> DataFrame:
    """Split documents across 2,048-token sequences and return the boundary records with their token ids."""
    return packing.cut_into_pieces(
        docs, packing.tokenizer_file(TOKENIZER), END_OF_DOCUMENT
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences, with a checksum of its token ids."""
    segments = split_documents(read_table(spark, data_dir, "documents"))
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences ready for training."""
    return packing.assemble_sequences(
        split_documents(read_table(spark, data_dir, "documents"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and its longest match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled rows of ``docs``, holding out a fifth of the labels for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(doc_id_bucket(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", (doc_id_bucket(5) == 0).alias("held_out"), "score", "predicted"
    )


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose edit distance is within 5% of their length, or eight characters."""
    return fingerprints.cluster_by_edit_distance(
        read_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(
        pages, create_small_df(spark, URL_RULES, urls.RULE_SCHEMA)
    ).drop("url")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    retained_text = F.coalesce("kept", F.lit(b""))
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return repeats.remove_repeats(docs, 200).select(
        "doc_id",
        (F.length(retained_text) + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 90% Jaccard similarity over three-word shingles."""
    return jaccard.similarity_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a seventh of the corpus held out, and return every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (doc_id_bucket(7) == 2).alias("held_out"), "text"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.lexicon.total).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
