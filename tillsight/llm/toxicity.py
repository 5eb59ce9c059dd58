"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so rare insults are learned
from few examples, and its L1 penalty leaves most weights at exactly zero. Only non-zero weights are
stored, keyed by their full 64-bit hashes. This keeps the model small enough to broadcast and prevents
long non-toxic texts from accumulating toxic weights through hash collisions.

Feature values use capped term frequency, so a repeated insult outweighs a word that merely resembles
one. Training scales values by inverse document frequency (IDF), which penalizes weights on common words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import arrays
from tillsight.llm.cluster import map_batches, prepare_workers
from tillsight.llm.corpus import sanitized_text
from tillsight.llm.words import tokenize_with_stems
from tillsight.llm.worker_memory import release_unused_memory, task_of

# Word-pair distances used in addition to unigrams: bigrams and one-word skip-grams.
_PAIR_DISTANCES = (1, 2)
# Word prefixes of these lengths are also features, so inflections of an insult share weights.
_STEM_BYTES = range(4, 9)
# Cap on a feature's term frequency within one text.
_MAX_OCCURRENCES = 3
# Every text has this feature; its weight is the intercept.
_BIAS_FEATURE = np.uint64(1)
_COUNTER_BITS = 25
_PREFILTER_BITS = 20
_MAX_UNMERGED_BLOCKS = 16


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings. Training uses a seeded sample of labeled texts, capped at ``max_rows`` and ``max_bytes``.

    ``min_texts`` is the approximate minimum document frequency of a feature. The sample bounds the model size.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 8
    min_texts: int = 3
    max_rows: int = 24_000
    max_bytes: int = 96 << 20
    seed: int = 42


class Example(NamedTuple):
    """Sparse feature vector for one text: feature indices and their capped counts."""

    features: np.ndarray
    counts: np.ndarray

    def among(self, feature_mask: np.ndarray) -> "Example":
        is_selected = feature_mask[self.features]
        return Example(self.features[is_selected], self.counts[is_selected])


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse model of hashed ``features`` and their non-zero per-occurrence ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each text is toxic. Null and empty texts are scored on the intercept only."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with task_of("toxicity"):
                yield from map(broadcast_model.value.probabilities, batches)

        # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
        return toxicity.asNondeterministic()(F.make_valid_utf8(text))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        shift = np.uint64(64 - _PREFILTER_BITS)
        vocabulary = pd.Index(self.features)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> shift] = True
        margins = np.zeros(len(texts))
        for start, num_rows in arrays.block_bounds(texts, 1 << 18):
            row_indices, feature_hashes = _extract_features(
                texts.slice(start, num_rows)
            )
            candidates = np.flatnonzero(
                prefilter.take((feature_hashes >> shift).view(np.int64))
            )
            row_indices, feature_indices, counts = _count_features(
                row_indices[candidates],
                vocabulary.get_indexer(feature_hashes[candidates]),
            )
            margins[start : start + num_rows] = np.bincount(
                row_indices, self.weights[feature_indices] * counts, num_rows
            )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the ``docs`` labeled 0 or 1 in ``labels`` (``doc_id, toxic``), using only text features.

    Rows with a null id or label are ignored, ids with conflicting labels count as toxic, and null text is
    treated as empty. With no training examples, the model has no weights and scores every text 0.5.
    """
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    valid_labels_df = labels.where(F.col("toxic").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    train_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    train_labels_df = train_labels_df.orderBy(sample_key, "doc_id").limit(
        settings.max_rows
    )
    sample_df = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(train_labels_df), "doc_id"
    )
    sorted_df = sample_df.repartition(1).sortWithinPartitions(sample_key, "text")
    weights_table = map_batches(
        sorted_df, _fit, "feature long, weight double", settings
    ).toArrow()
    return ToxicityModel(
        weights_table["feature"].to_numpy().view(np.uint64),
        weights_table["weight"].to_numpy(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5), overwriting columns with those names."""
    scored_df = docs.withColumn("score", model.score(docs.sparkSession, F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A model with no weights keeps all rows."""
    if not len(model.weights):
        return docs
    return docs.where(model.score(docs.sparkSession, F.col("text")) < threshold)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    words, stems = tokenize_with_stems(texts, _STEM_BYTES)
    word_rows = arrays.offsets_to_row_indices(words.offsets)
    left_hashes = words.hashes
    row_indices = [
        np.arange(len(texts)),
        word_rows,
        *(arrays.offsets_to_row_indices(stem.offsets) for stem in stems),
    ]
    feature_hashes = [
        np.full(len(texts), _BIAS_FEATURE),
        words.hashes,
        *(stem.hashes for stem in stems),
    ]
    for distance in _PAIR_DISTANCES:
        left_hashes = left_hashes * arrays.GOLDEN_RATIO_64
        same_text = word_rows[distance:] == word_rows[:-distance]
        row_indices.append(word_rows[distance:][same_text])
        feature_hashes.append(
            (left_hashes[:-distance] + words.hashes[distance:])[same_text]
        )
    return np.concatenate(row_indices), np.concatenate(feature_hashes)


def _distinct_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.run_start_mask(values)]


def _count_features(
    row_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, feature indices and capped counts, sorted by row and feature. Skip feature index -1."""
    pair_keys, counts = np.unique(
        (row_indices << 32 | feature_indices)[feature_indices >= 0], return_counts=True
    )
    return (
        pair_keys >> 32,
        pair_keys.astype(np.int32),
        np.minimum(counts, _MAX_OCCURRENCES).astype(np.uint8),
    )


def _take_bounded_sample(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> list[pa.RecordBatch]:
    sample = []
    for block in arrays.split_batches(batches):
        if block["text"].nbytes <= max_bytes:
            max_bytes -= block["text"].nbytes
            # Use the system allocator, as NumPy does, so the examples can reuse the memory freed by the texts.
            sample.append(pa.concat_batches([block], pa.system_memory_pool()))
    return sample


def _select_frequent_features(
    sample: list[pa.RecordBatch], min_texts: int
) -> np.ndarray:
    counters = np.zeros(1 << _COUNTER_BITS, np.uint8)
    shift = np.uint64(64 - _COUNTER_BITS)
    frequent_features = [np.array([_BIAS_FEATURE])]
    for block in sample:
        row_indices, feature_hashes = _extract_features(block["text"])
        buckets = (feature_hashes >> shift).view(np.int64)
        unique_buckets, doc_counts = np.unique(
            _distinct_values(buckets << 32 | row_indices) >> 32, return_counts=True
        )
        counters[unique_buckets] = np.minimum(
            counters[unique_buckets] + doc_counts, 255
        )
        frequent_features.append(
            _distinct_values(feature_hashes[counters[buckets] >= min_texts])
        )
        if len(frequent_features) > _MAX_UNMERGED_BLOCKS:
            frequent_features = [_distinct_values(np.concatenate(frequent_features))]
    return _distinct_values(np.concatenate(frequent_features))


def _build_examples(
    sample: list[pa.RecordBatch], min_texts: int
) -> tuple[np.ndarray, list[Example]]:
    """Return the feature vocabulary and a sparse example for each text. Empties ``sample`` in place."""
    vocabulary = pd.Index(_select_frequent_features(sample, min_texts))
    examples = []
    release_unused_memory()
    while sample:
        block = sample.pop(0)
        row_indices, feature_hashes = _extract_features(block["text"])
        row_indices, feature_indices, counts = _count_features(
            row_indices, vocabulary.get_indexer(feature_hashes)
        )
        split_points = np.searchsorted(row_indices, np.arange(1, len(block)))
        examples += map(
            Example,
            np.split(feature_indices, split_points),
            np.split(counts, split_points),
        )
    return vocabulary.to_numpy(), examples


def _compute_idf_scales(
    features: np.ndarray, examples: list[Example], min_texts: int
) -> np.ndarray:
    """Return each feature's per-occurrence scale: its IDF, normalized so that the maximum feature value is 1."""
    doc_counts = np.zeros(len(features))
    for example in examples:
        doc_counts[example.features] += 1
    num_docs = max(len(examples), 1)
    idf = np.log1p(num_docs / np.maximum(doc_counts, min_texts)) / math.log1p(
        num_docs / min_texts
    )
    return np.where(features == _BIAS_FEATURE, 1.0, idf / _MAX_OCCURRENCES)


def _compute_proximal_weights(
    z: np.ndarray, sqrt_n: np.ndarray, settings: FtrlConfig
) -> np.ndarray:
    soft_thresholded_z = z - np.minimum(np.maximum(z, -settings.l1), settings.l1)
    return -soft_thresholded_z / (
        (settings.beta + sqrt_n) / settings.alpha + settings.l2
    )


def fit_ftrl_proximal(
    examples: list[Example], labels: list[int], scales: np.ndarray, settings: FtrlConfig
) -> np.ndarray:
    """Fit weights with FTRL-proximal on feature counts times ``scales``. ``z`` and ``n`` follow the paper's notation."""
    z, sqrt_n = np.zeros((2, len(scales)))
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)).tolist():
            feature_indices = examples[i].features.astype(np.intp)
            values = examples[i].counts * scales[feature_indices]
            old_z = z[feature_indices]
            old_sqrt_n = sqrt_n[feature_indices]
            weights = _compute_proximal_weights(old_z, old_sqrt_n, settings)
            gradient = (
                0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - labels[i]
            ) * values
            sqrt_n[feature_indices] = new_sqrt_n = np.sqrt(
                old_sqrt_n * old_sqrt_n + gradient * gradient
            )
            z[feature_indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
            )
    return _compute_proximal_weights(z, sqrt_n, settings)


def _fit(batches: Iterator[pa.RecordBatch], settings: FtrlConfig) -> Iterator[list]:
    sample = _take_bounded_sample(batches, settings.max_bytes)
    labels = [label for block in sample for label in block["toxic"].to_pylist()]
    features, examples = _build_examples(sample, settings.min_texts)
    scales = _compute_idf_scales(features, examples, settings.min_texts)
    # Early prediction errors leave spurious weights on harmless words. Refitting the selected features from
    # scratch with a different example order removes most of them.
    feature_mask = (fit_ftrl_proximal(examples, labels, scales, settings) != 0) | (
        features == _BIAS_FEATURE
    )
    examples = [example.among(feature_mask) for example in examples]
    weights = (
        fit_ftrl_proximal(
            examples, labels, scales, replace(settings, seed=settings.seed + 1)
        )
        * scales
    )
    yield [features[weights != 0].view(np.int64), weights[weights != 0]]
