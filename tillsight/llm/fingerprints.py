"""Document fingerprints whose Hamming distance approximates edit distance, and near-duplicate clustering.

A fingerprint consists of bits sampled from the random walks in ``walks``. LSH banding puts texts that differ
by a few characters in the same bucket, and candidate pairs are verified by exact edit distance. Walks lose
alignment after many edits, so the n-gram bands from ``edits`` add buckets. Short texts are also bucketed by length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import arrays
from tillsight.llm.circles import build_candidate_groups, assign_tiles
from tillsight.llm.cluster import (
    Store,
    map_batches,
    prepare_workers,
    scratch_tables,
    stored,
)
from tillsight.llm.components import component_roots
from tillsight.llm.corpus import MAX_BROADCAST_IDS, sanitized_text
from tillsight.llm.edits import GRAM_BANDS, EditLimit, EditDistanceMatcher, gram_bands
from tillsight.llm.walks import BITS_PER_WALK, NUM_WALKS, embedding_for
from tillsight.operators.frames import broadcast_if_small, skew_aware_join
from tillsight.session import get_shuffle_partitions

FINGERPRINT_BITS = NUM_WALKS * BITS_PER_WALK
NEAR_DUPLICATE_LIMIT = EditLimit(percent=5, least=8)
# Texts up to this length are compared with all others of a similar length.
EXACT_CHARS = 256

_BAND_DIGITS = 8
_COMPARISON_BLOCK_BYTES = 2 << 20
# Each text counts as at least 1/N of a block, which bounds the number of short texts compared in a task.
_MAX_TEXTS_PER_BLOCK = 128


def fingerprint(spark: SparkSession, text: Column, seed: int = 42) -> Column:
    """Compute a ``FINGERPRINT_BITS``-bit hexadecimal fingerprint of the full text.

    Identical texts get identical fingerprints. Null is treated as empty, and both map to all zeros.
    """
    prepare_workers(spark)

    @F.arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return embedding_for(seed).fingerprints(texts)

    return compute_fingerprints(F.coalesce(F.make_valid_utf8(text), F.lit("")))


def with_fingerprints(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, overwriting any existing column of that name."""
    return docs.withColumn(
        "fingerprint", fingerprint(docs.sparkSession, F.col("text"), seed)
    )


def split_into_bands(fingerprint: Column) -> list[Column]:
    """Split a fingerprint into 32-bit LSH bands, each sampled from a single walk."""
    starts = range(1, FINGERPRINT_BITS // 4, _BAND_DIGITS)
    return [
        F.conv(F.substring(fingerprint, start, _BAND_DIGITS), 16, 10).cast("long")
        for start in starts
    ]


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps, from 0 to 1, at which two texts' walks agree.

    The estimate is corrected for half of the fingerprint bits matching by chance.
    """
    hamming_distance = sum(
        F.bit_count(a.bitwiseXOR(b))
        for a, b in zip(split_into_bands(left), split_into_bands(right))
    )
    return F.greatest(1 - 2 * hamming_distance / FINGERPRINT_BITS, F.lit(0.0))


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | EditLimit = NEAR_DUPLICATE_LIMIT,
    seed: int = 42,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two texts are linked if they share a candidate group and their edit distance in code points is at most
    ``max_edits``, either a percentage of their length or a fixed number. There are no false positives. Identical
    texts, including null and empty ones, are always linked, and there are no false negatives among texts of up
    to ``EXACT_CHARS``. Longer texts rely on LSH bands, which can miss a pair whose edits are scattered and close
    to the limit. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are linked.

    Exact duplicates are collapsed into one node. Group members are first compared with the group's leader. Those
    still in different clusters are then compared in tiles of about twice ``block_chars``; the tile size does not
    affect the result.
    """
    limit = (
        max_edits
        if isinstance(max_edits, EditLimit)
        else EditLimit(percent=0, least=max_edits)
    )
    texts = (
        docs.dropna(subset="doc_id")
        .select("doc_id", sanitized_text())
        .withColumn("digest", F.sha2("text", 256))
    )
    with scratch_tables(docs.sparkSession) as store:
        nodes = store(
            texts.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.first("text").alias("text")
            )
        )
        duplicate_links = skew_aware_join(
            texts.select("doc_id", "digest"), nodes.select("digest", "node"), "digest"
        ).drop("digest")

        candidate_groups = store(
            build_candidate_groups(_compute_signatures(nodes, limit, seed, store))
        )
        candidate_ids = broadcast_if_small(
            store(candidate_groups.select("node").distinct()), MAX_BROADCAST_IDS
        )
        candidate_texts = store(
            nodes.select("node", "text").join(candidate_ids, "node")
        )
        members = candidate_groups.join(candidate_texts, "node")
        leader_pairs = skew_aware_join(
            members.filter("node != leader"),
            candidate_texts.toDF("leader", "led_by"),
            "leader",
            "inner",
        )
        leader_links = map_batches(
            leader_pairs, _near_leader, candidate_groups.schema, limit
        )
        initial_clusters = component_roots(leader_links.union(duplicate_links), store)
        roots = component_roots(
            _find_cross_cluster_links(
                initial_clusters, members, limit, block_chars
            ).union(initial_clusters),
            store,
        )

        labelled = skew_aware_join(
            texts.select("doc_id"), roots.toDF("doc_id", "root"), "doc_id"
        )
        return stored(
            labelled.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
        )


def _compute_signatures(
    nodes: DataFrame, limit: EditLimit, seed: int, store: Store
) -> DataFrame:
    """Return ``node, signature`` rows: each text's walk and n-gram bands, plus two length buckets for short texts."""

    @F.arrow_udf("array<long>")
    def compute_gram_bands(texts: pa.Array) -> pa.Array:
        block_bands = [
            gram_bands(texts.slice(*bounds))
            for bounds in arrays.block_bounds(texts, 1 << 17)
        ]
        return arrays.list_column(
            np.concatenate(block_bands).ravel(), np.arange(len(texts) + 1) * GRAM_BANDS
        )

    derived_columns = {"chars": F.length("text"), "grams": compute_gram_bands("text")}
    fingerprinted = store(
        with_fingerprints(nodes.select("node", "text"), seed)
        .withColumns(derived_columns)
        .drop("text")
    )
    walk_bands = F.array(
        *(
            F.shiftleft(band, 8) + band_index
            for band_index, band in enumerate(split_into_bands(F.col("fingerprint")))
        )
    )
    # Short texts within the edit limit fall in the same or adjacent length buckets.
    length_bucket = F.floor(F.col("chars") / max(1, int(limit.at(EXACT_CHARS))))
    length_signatures = F.when(
        F.col("chars") <= EXACT_CHARS, F.array(-1 - length_bucket, -2 - length_bucket)
    ).otherwise(F.array())
    return fingerprinted.select(
        "node",
        F.explode(F.concat(walk_bands, "grams", length_signatures)).alias("signature"),
    )


def _near_leader(batches: Iterator[pa.RecordBatch], limit: EditLimit) -> Iterator[list]:
    for batch in batches:
        concatenated = pc.binary_join_element_wise(
            batch["text"], batch["led_by"], pa.scalar("", batch["text"].type)
        )
        for bounds in arrays.block_bounds(concatenated, _COMPARISON_BLOCK_BYTES):
            block = batch.slice(*bounds)
            rows = np.arange(bounds[1])
            is_match = EditDistanceMatcher(
                pa.concat_arrays([block["text"], block["led_by"]]), limit
            ).near(rows, rows + len(block))
            yield block.select(["node", "leader"]).filter(is_match).columns


def _find_cross_cluster_links(
    clusters: DataFrame, members: DataFrame, limit: EditLimit, block_chars: int
) -> DataFrame:
    """Find enough root-to-root links to merge all ``clusters`` with matching texts in the same candidate group."""
    load = F.least(
        F.greatest(F.length("text"), F.lit(block_chars // _MAX_TEXTS_PER_BLOCK)),
        F.lit(block_chars),
    )
    derived_columns = {"hub": F.coalesce("root", "node"), "load": load}
    tiles = assign_tiles(
        members.join(clusters, "node", "left").withColumns(derived_columns), block_chars
    )
    tiles = tiles.select("tile", "hub", "block", "partner", "text")
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return map_batches(partitioned_tiles, _verify_tiles, clusters.schema, limit)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], limit: EditLimit
) -> Iterator[list]:
    for tiles in arrays.align_batches_to_groups(
        arrays.split_batches(batches, block_bytes=_COMPARISON_BLOCK_BYTES), "tile"
    ):
        matcher = EditDistanceMatcher(tiles["text"], limit)
        cluster_ids = tiles["hub"].dictionary_encode().indices.to_numpy().copy()
        links = []
        for pairs in _iter_candidate_pairs(tiles):
            pairs = pairs[cluster_ids[pairs[:, 0]] != cluster_ids[pairs[:, 1]]]
            for left, right in pairs[matcher.near(*pairs.T)].tolist():
                if cluster_ids[left] != cluster_ids[right]:
                    cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
                    links.append((left, right))
        if links:
            yield [tiles["hub"].take(list(endpoints)) for endpoints in zip(*links)]


def _iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare in each tile, batching small tiles into a single comparison."""
    block = tiles["block"].to_numpy()
    partner = tiles["partner"].to_numpy()
    pending_pairs, num_pending = [], 0
    for start, end in pairwise(arrays.group_offsets(tiles, "tile")):
        pending_pairs.append(
            start
            + np.argwhere(np.triu(partner[start:end, None] == block[start:end], 1))
        )
        num_pending += len(pending_pairs[-1])
        if num_pending >= _MAX_TEXTS_PER_BLOCK**2 or end == len(tiles):
            yield np.concatenate(pending_pairs)
            pending_pairs, num_pending = [], 0
