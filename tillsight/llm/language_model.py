"""Train a hashed maximum-entropy language model on a full corpus, and score texts with it.

The token count table can be arbitrarily large. Only its most frequent entries, its per-class totals and the
weights are broadcast; counts of rarer tokens are looked up with a join. Tokens are identified by 64-bit hashes.

Training runs for one epoch, split into a few phases. In each phase, every task starts from the broadcast
weights and takes gradient steps on its own partition, then Spark averages the updates per weight row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm import arrays, maxent
from tillsight.llm.cluster import map_batches, scratch_tables, stored
from tillsight.llm.maxent import UNKNOWN, WIDTH, Choices, Lexicon
from tillsight.operators.frames import skew_aware_join

_SLAB_ROWS = 256
_BATCH_SLABS = 512
_ROWS_PER_TOKEN = 16
_MIN_ROW_BITS = 18
_UPDATES_SCHEMA = "slab int, change binary, energy binary"
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and model size limits.

    The model grows with the vocabulary, capped at ``2 ** row_bits`` weight rows of 64 bytes and ``16 ** levels``
    softmax leaves to fit in worker memory. Beyond these limits no word is dropped, but hash collisions increase.
    Counts of the top ``lexicon_size`` tokens are broadcast, and the rest are joined.
    """

    row_bits: int = 20
    lexicon_size: int = 1 << 16
    levels: int = 5
    phases: int = 3
    learning_rate: float = 0.4
    tokens_per_task: int = 7_000_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language model. ``counts`` has a ``token, count`` row for each distinct training token."""

    counts: DataFrame
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on each full ``text``, split on ASCII whitespace with A-Z lowercased and an end token appended.

    A null or empty text yields only the end token, and duplicate rows are all counted. With empty input every
    token is unknown and has probability 1. Counts are independent of partitioning; weights vary slightly with it.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_tokens, "token long, count long")
    counts = stored(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    lexicon = _build_lexicon(counts, config)

    row_bits = min(
        config.row_bits,
        max(_MIN_ROW_BITS, (_ROWS_PER_TOKEN * lexicon.distinct).bit_length()),
    )
    weights = np.zeros((1 << row_bits, WIDTH), np.float32)
    grad_sq_sum = np.zeros(len(weights), np.float32)
    num_tasks = max(
        1, math.ceil(lexicon.total / config.phases / config.tokens_per_task)
    )
    for phase in range(config.phases):
        state = docs.sparkSession.sparkContext.broadcast(
            (lexicon, weights, grad_sq_sum)
        )
        phase_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.phases)) == phase
        ).coalesce(num_tasks)
        updates = map_batches(
            phase_texts, _local_updates, _UPDATES_SCHEMA, state, config.learning_rate
        )
        averaged = map_batches(
            updates.repartition("slab").sortWithinPartitions("slab"),
            _average_updates,
            _UPDATES_SCHEMA,
        )
        with scratch_tables(docs.sparkSession) as store:
            for batch in store(averaged).toArrow().to_batches():
                rows = arrays.concat_ranges(
                    batch["slab"].to_numpy() * _SLAB_ROWS,
                    np.full(len(batch), _SLAB_ROWS),
                )
                weights[rows] += arrays.unpack_column(batch["change"], np.float16)[
                    0
                ].reshape(-1, WIDTH)
                grad_sq_sum[rows] += arrays.unpack_column(batch["energy"], np.float32)[
                    0
                ]
        state.destroy()
    return LanguageModel(counts, lexicon, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with four score columns, overwriting any existing columns of the same names.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the
    model's log10 probability of the full text, and ``base_score`` is the unigram baseline with add-one smoothing.
    Null text is treated as empty. Each row is scored independently, regardless of its other columns.
    """
    inputs = docs.drop(*_SCORE_COLUMNS).select(
        "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )
    partial_schema = StructType.fromDDL(
        "n_tokens long, log_counts double, gain double, rare array<long>, if_known array<float>"
    )
    state = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.weights))
    scored = map_batches(
        inputs,
        _score_frequent,
        StructType([inputs.schema["rest"], *partial_schema]),
        state,
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_tokens = scored.select(
        "row", F.inline(F.arrays_zip("rare", "if_known")).alias("token", "if_known")
    )
    rare_stats = (
        skew_aware_join(rare_tokens, model.counts, "token", "inner")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)), F.sum("if_known"))
        .toDF("row", "rare_known", "rare_log_counts", "rare_gain")
    )
    n_known = F.col("n_tokens") - F.size("rare") + F.coalesce("rare_known", F.lit(0))
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    base_score = log_counts - F.col("n_tokens") * math.log10(
        model.lexicon.smoothed_total
    )
    scores = (
        F.col("n_tokens"),
        n_known,
        base_score,
        base_score + F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)),
    )
    score_columns = (column.alias(name) for column, name in zip(scores, _SCORE_COLUMNS))
    return (
        scored.join(rare_stats, "row", "left")
        .select("rest.*", *score_columns)
        .drop("text")
    )


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    total_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    top_counts = counts.orderBy(F.desc("count"), "token").limit(config.lexicon_size)
    top_table = top_counts.toArrow()
    levels = min(config.levels, maxent.required_levels(vocab_size))
    lexicon = Lexicon(
        top_table["token"].to_numpy(),
        top_table["count"].to_numpy(),
        total_tokens or 0,
        vocab_size,
        levels,
    )

    rare_counts = np.zeros(len(lexicon.hashed_members), np.float32)
    rare_by_leaf = counts.join(F.broadcast(top_counts), "token", "left_anti").groupBy(
        F.pmod("token", F.lit(len(rare_counts)))
    )
    leaves, sums = rare_by_leaf.agg(F.sum(F.col("count") + 1)).toArrow().columns
    rare_counts[leaves.to_numpy()] = sums.to_numpy()
    return replace(lexicon, unlisted=rare_counts)


def _row_bits(weights: np.ndarray) -> int:
    return len(weights).bit_length() - 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in arrays.split_batches(batches, block_bytes=16 << 20):
        tokens = [
            maxent.tokenise_texts(block["text"])[0]
            for block in arrays.split_batches([chunk])
        ]
        yield np.unique(np.concatenate(tokens), return_counts=True)


def _local_updates(
    batches: Iterator[pa.RecordBatch], state: Broadcast, rate: float
) -> Iterator[list]:
    """Train on this partition and emit weight deltas in slabs (blocks of rows), skipping unchanged slabs."""
    lexicon, global_weights, global_grad_sq_sum = state.value
    weights = global_weights.copy()
    grad_sq_sum = global_grad_sq_sum.copy()
    for block in arrays.split_batches(batches, block_bytes=1 << 18):
        tokens, offsets = maxent.tokenise_texts(block["text"])
        choices = Choices.of(tokens, offsets, lexicon, _row_bits(weights))
        maxent.adagrad_update(choices, weights, grad_sq_sum, lexicon.log_priors, rate)
    weights -= global_weights
    grad_sq_deltas = (grad_sq_sum - global_grad_sq_sum).reshape(-1, _SLAB_ROWS)
    updated_slabs = np.flatnonzero(grad_sq_deltas.any(axis=1))
    weight_deltas = weights.reshape(-1, _SLAB_ROWS, WIDTH)
    for slabs in np.split(
        updated_slabs, range(_BATCH_SLABS, len(updated_slabs), _BATCH_SLABS)
    ):
        yield _update_columns(
            slabs, weight_deltas[slabs].astype(np.float16), grad_sq_deltas[slabs]
        )


def _update_columns(
    slabs: np.ndarray, weight_deltas: np.ndarray, grad_sq_deltas: np.ndarray
) -> list:
    offsets = np.arange(len(slabs) + 1) * _SLAB_ROWS
    return [
        slabs,
        arrays.pack_column(weight_deltas.ravel(), offsets * WIDTH),
        arrays.pack_column(grad_sq_deltas.ravel(), offsets),
    ]


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Average each row's weight deltas, weighted by each task's sum of squared gradients for that row.

    Only running sums per slab are held in memory.
    """
    weighted_sums, grad_sq_sums = {}, {}
    for block in arrays.split_batches(batches, "change"):
        weight_deltas = arrays.unpack_column(block["change"], np.float16)[0].reshape(
            -1, _SLAB_ROWS, WIDTH
        )
        grad_sq_deltas = arrays.unpack_column(block["energy"], np.float32)[0].reshape(
            -1, _SLAB_ROWS, 1
        )
        for slab, delta, grad_sq in zip(
            block["slab"].to_pylist(), weight_deltas, grad_sq_deltas
        ):
            weighted_sums[slab], grad_sq_sums[slab] = (
                weighted_sums.get(slab, 0) + delta * grad_sq,
                grad_sq_sums.get(slab, 0) + grad_sq,
            )
    if weighted_sums:
        grad_sq = np.stack(list(grad_sq_sums.values()))
        mean_deltas = np.stack(list(weighted_sums.values())) / np.maximum(
            grad_sq, 1e-20
        )
        yield _update_columns(
            np.array(list(weighted_sums)), mean_deltas.astype(np.float16), grad_sq
        )


def _score_frequent(
    batches: Iterator[pa.RecordBatch], state: Broadcast
) -> Iterator[list]:
    """Score each text, treating tokens outside the broadcast lexicon as unknown.

    Each such token is emitted with the score correction to apply if it was seen in training.
    """
    lexicon, weights = state.value
    log_counts = np.append(np.log10(lexicon.counts + 1), 0.0)

    def compute_gains(features: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return maxent.log10_gains(
            Choices.after(features, tokens, lexicon, _row_bits(weights)),
            weights,
            lexicon,
        )

    for block in arrays.split_batches(batches, block_bytes=1 << 18):
        tokens, offsets = maxent.tokenise_texts(block["text"])
        ranks, features = lexicon.ranks(tokens), maxent.history_features(
            tokens, offsets
        )
        rare_indices = np.flatnonzero(ranks < 0)
        gains = compute_gains(features, np.where(ranks < 0, UNKNOWN, tokens))
        corrections = (
            compute_gains(features[:, rare_indices], tokens[rare_indices])
            - gains[rare_indices]
        )
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield [
            block["rest"],
            np.diff(offsets),
            np.add.reduceat(log_counts[ranks], offsets[:-1]),
            np.add.reduceat(gains, offsets[:-1]),
            arrays.list_column(tokens[rare_indices], rare_offsets),
            arrays.list_column(corrections.astype(np.float32), rare_offsets),
        ]
