"""An exact Jaccard similarity join over word shingles, with candidates from PartEnum signatures.

1. Prune documents that have too many unique shingles (those in no other document) to reach the
   threshold, and deduplicate identical sets.
2. Compute PartEnum ``signatures`` for each set. Similar sets share at least one.
3. Verify the candidates that share a signature against their full sets, in ``circles``.
4. Merge the links from all tasks into connected components.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillsight.llm import arrays
from tillsight.llm.circles import find_verified_links
from tillsight.llm.cluster import map_batches, scratch_tables, stored
from tillsight.llm.components import component_roots
from tillsight.llm.corpus import MAX_BROADCAST_IDS, Census
from tillsight.llm.signatures import PartEnum
from tillsight.llm.words import tokenize_whitespace
from tillsight.operators.frames import broadcast_if_small, skew_aware_join

# Sample just enough of the hash range to prune texts in which at least this fraction of shingles is unique.
_UNIQUE_SHINGLE_SAMPLE_FRACTION = 0.45
_TEXT_BYTES_PER_BUCKET = 2 << 20


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    max_task_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``n_links`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if it is shorter. Two documents are linked if
    ``100 * intersection >= percent * union``. Disabling ``count_links`` omits ``n_links``, which skips most
    comparisons among near-duplicates. ``max_task_shingles`` bounds memory usage and does not affect the
    result.

    A text that is null or has no words has an empty set and no links. Rows with a null ``doc_id`` are dropped;
    for duplicate ids, the lexicographically greatest text is used. Other columns are ignored.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words positive")
    corpus_stats = Census.of(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if not corpus_stats.ids_are_keys:
        texts = (
            texts.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )

    with scratch_tables(docs.sparkSession) as store:
        unique_counts = store(
            _count_unique_shingles(
                texts, corpus_stats.text_bytes, shingle_words, percent
            )
        )
        unique_counts = broadcast_if_small(unique_counts, MAX_BROADCAST_IDS)
        schema = "doc_id long, n_shingles long, digest binary, shingles binary"
        sets = store(
            map_batches(
                texts.join(unique_counts, "doc_id", "left"),
                _linkable_sets,
                schema,
                shingle_words,
                percent,
            )
        )
        candidates = sets.filter(F.col("digest").isNotNull())
        distinct_sets = store(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        nodes = candidates.select(
            F.col("doc_id").alias("node"), "n_shingles", "shingles"
        )
        nodes = store(
            nodes.join(
                broadcast_if_small(distinct_sets.drop("digest"), MAX_BROADCAST_IDS),
                "node",
            )
        )

        signatures = store(
            map_batches(nodes, _sign, "signature long, node long", PartEnum(percent))
        )
        links = find_verified_links(
            signatures,
            nodes,
            Fraction(percent, 100),
            count_links,
            max_task_shingles,
            store,
        )
        roots = component_roots(links.select("node", "joined_to"), store)

        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        enriched = skew_aware_join(
            candidates,
            distinct_sets.join(roots, "node", "left").join(link_counts, "node", "left"),
            "digest",
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        clustered = enriched.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "node").alias("component_id"),
            n_links,
        )
        pruned = sets.filter(F.col("digest").isNull()).select(
            "doc_id", "n_shingles", "doc_id", F.lit(0)
        )
        return stored(
            clustered.union(pruned).drop(*([] if count_links else ["n_links"]))
        )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with a null ``doc_id`` are all kept. Rows with the same id are first deduplicated to the one with the
    lexicographically greatest text.
    """
    components = similarity_components(docs, shingle_words, percent, count_links=False)
    duplicate_ids = broadcast_if_small(
        components.filter("doc_id != component_id").select("doc_id"), MAX_BROADCAST_IDS
    )
    if docs.agg(F.count("doc_id") > F.count_distinct("doc_id")).first()[0]:
        max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
        deduplicated = (
            docs.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(max_text_row)
            .select("row.*")
        )
        docs = deduplicated.union(docs.filter(F.col("doc_id").isNull()))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _count_unique_shingles(
    texts: DataFrame, text_bytes: int, shingle_words: int, percent: int
) -> DataFrame:
    """Compute a lower bound on the number of each document's shingles that occur in no other document."""
    sample_fraction = min(1.0, (100 - percent) / 100 / _UNIQUE_SHINGLE_SAMPLE_FRACTION)
    num_buckets = max(
        1, math.ceil(text_bytes * sample_fraction / _TEXT_BYTES_PER_BUCKET)
    )
    shingle_buckets = map_batches(
        texts,
        _deal_shingles,
        "lot int, marks binary, owners binary",
        shingle_words,
        sample_fraction,
        num_buckets,
    )
    owner_buckets = map_batches(
        _partition_by_bucket(shingle_buckets),
        _return_private,
        "lot int, owners binary",
        num_buckets,
    )
    return map_batches(
        _partition_by_bucket(owner_buckets), _count_owners, "doc_id long, private long"
    )


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    return df.repartition("lot").sortWithinPartitions("lot")


def shingle_sets(
    texts: pa.Array, shingle_words: int, share: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets.

    ``share`` is the fraction of the hash range to sample.
    """
    words = tokenize_whitespace(texts)
    padded_hashes, text_offsets = words.spaced(shingle_words)
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(text_offsets[:-1], counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    if share < 1:
        sampled_indices = np.flatnonzero(shingles < np.uint64(share * 2**64))
        shingles = shingles[sampled_indices]
        offsets = np.searchsorted(sampled_indices, offsets)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = arrays.run_start_mask(shingles)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _deal_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, share: float, lots: int
) -> Iterator[list]:
    """Hash-partition shingles into ``lots`` buckets, emitting one row per bucket for every few megabytes of text.

    Hashes are truncated to 32 bits. Collisions only loosen the lower bound on unique shingles.
    """
    for chunk in arrays.split_batches(batches, block_bytes=4 << 20):
        sets = [
            shingle_sets(block["text"], shingle_words, share)
            for block in arrays.split_batches([chunk])
        ]
        shingles = np.concatenate([hashes for hashes, _ in sets])
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(),
            np.concatenate([np.diff(offsets) for _, offsets in sets]),
        )
        indices = _capped_occurrence_indices(shingles)
        yield _pack_by_bucket(
            shingles[indices],
            lots,
            shingles[indices].astype(np.uint32),
            doc_ids[indices],
        )


def _pack_by_bucket(hashes: np.ndarray, lots: int, *columns: np.ndarray) -> list:
    bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(lots)).astype(
        np.min_scalar_type(lots)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(bucket_ids[order])), len(order)
    )
    return [
        bucket_ids[order[offsets[:-1]]],
        *(arrays.pack_column(column[order], offsets) for column in columns),
    ]


def _capped_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return sorted indices that keep at most two occurrences of each value.

    Two are enough to detect a shared value, and the cap prevents bucket skew.
    """
    order = np.argsort(values)
    sorted_values = values[order]
    keep_mask = np.ones(len(values), bool)
    keep_mask[order[2:][sorted_values[2:] == sorted_values[:-2]]] = False
    return np.flatnonzero(keep_mask)


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_to_groups(
        arrays.split_batches(batches, "owners"), "lot"
    ):
        yield from (
            batch[start:end]
            for start, end in pairwise(arrays.group_offsets(batch, "lot"))
        )


def _return_private(batches: Iterator[pa.RecordBatch], lots: int) -> Iterator[list]:
    """Emit the document id of every shingle hash that occurs exactly once, bucketed by document id."""
    for bucket in _iter_buckets(batches):
        hashes, _ = arrays.unpack_column(bucket["marks"], np.uint32)
        indexed_hashes = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes)))
        unique_indices = (
            indexed_hashes[
                arrays.singleton_mask(arrays.run_start_mask(indexed_hashes >> 32))
            ]
            & 0xFFFFFFFF
        )
        doc_ids = np.sort(
            arrays.unpack_column(bucket["owners"], np.int64)[0][unique_indices]
        )
        yield _pack_by_bucket(arrays.mix64(doc_ids.view(np.uint64)), lots, doc_ids)


def _count_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for bucket in _iter_buckets(batches):
        yield np.unique(
            arrays.unpack_column(bucket["owners"], np.int64)[0], return_counts=True
        )


def _linkable_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int
) -> Iterator[list]:
    """Emit each set's size, digest and shingles. The last two are null if it shares too few shingles to match."""
    for block in arrays.split_batches(batches):
        shingles, offsets = shingle_sets(block["text"], shingle_words)
        sizes = np.diff(offsets)
        unique_counts = block["private"].fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & (
            100 * (sizes - unique_counts) >= percent * sizes
        )
        sets = [
            shingles[start:end].tobytes() if is_candidate else None
            for start, end, is_candidate in zip(offsets, offsets[1:], candidate_mask)
        ]
        yield [
            block["doc_id"],
            sizes,
            [set_bytes and xxh3_128_digest(set_bytes) for set_bytes in sets],
            sets,
        ]


def _sign(batches: Iterator[pa.RecordBatch], scheme: PartEnum) -> Iterator[list]:
    for block in arrays.split_batches(batches, "shingles"):
        row_indices, signatures = scheme.signatures(
            *arrays.unpack_column(block["shingles"], np.uint64)
        )
        yield [signatures.view(np.int64), block["node"].take(row_indices)]
