"""Verify similarity join candidates without materializing candidate pairs.

The smallest node with a given signature is its *leader*, and all nodes sharing a signature with a leader
form its *candidate group*. Each pair of sets is compared only in the first group containing both, rather
than once per shared signature. A task receives the shingle sets and returns one row per linked node, with
the node it is connected to and its link count.

Members of a group too large for one task are first compared with the leader only. Those similar enough use
the leader as their *hub* and need no comparison with each other. The remaining comparisons are partitioned
into tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import arrays
from tillsight.llm.cluster import Store, map_batches
from tillsight.llm.corpus import MAX_BROADCAST_IDS
from tillsight.operators.frames import broadcast_if_small, skew_aware_join
from tillsight.session import get_shuffle_partitions

# Every set counts as at least 1/N of a task's capacity, which bounds the number of sets compared per task.
_MAX_SETS_PER_BLOCK = 512


def find_verified_links(
    signatures: DataFrame,
    nodes: DataFrame,
    threshold: Fraction,
    count_links: bool,
    max_task_shingles: int,
    store: Store,
) -> DataFrame:
    """Return ``node, joined_to, links`` rows with enough edges to preserve the connected components.

    Summing ``links`` per node gives its total link count. ``signatures`` has ``signature, node``. ``nodes`` has
    ``node, n_shingles, shingles`` and the number of ``copies`` each node represents. If ``count_links`` is false,
    already connected sets are not compared, so totals are undercounted.
    """
    load = F.least(
        F.greatest("n_shingles", F.lit(max_task_shingles // _MAX_SETS_PER_BLOCK)),
        F.lit(max_task_shingles),
    )
    candidates = (
        build_candidate_groups(signatures)
        .groupBy("node")
        .agg(F.collect_list("leader").alias("leaders"))
    )
    candidates = store(
        candidates.join(nodes.select("node", "copies", load.alias("load")), "node")
    )
    members = candidates.withColumn("leader", F.explode("leaders"))
    shingle_sets = nodes.select("node", "shingles")

    # Jaccard distance is a metric, so sets within half the allowed distance of a hub all match each other.
    hubs = _assign_hubs(
        members,
        shingle_sets,
        (1 + threshold) / 2 if count_links else threshold,
        max_task_shingles,
        store,
    )
    hubs_with_totals = skew_aware_join(
        hubs, hubs.groupBy("hub").agg(F.sum("copies").alias("gathered")), "hub"
    )

    earlier_leaders = F.filter(
        "leaders", lambda leader: leader < F.col("leader")
    ).alias("earlier")
    tiles = assign_tiles(
        members.join(hubs.drop("copies"), "node", "left"), max_task_shingles
    )
    tiles = _join_shingle_sets(
        store(
            tiles.select(
                "tile", "node", "copies", "hub", "block", "partner", earlier_leaders
            )
        ),
        shingle_sets,
    )
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(nodes.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    verified_links = map_batches(
        partitioned_tiles,
        _verify_tiles,
        "node long, joined_to long, links long",
        threshold,
        count_links,
    )
    return store(
        verified_links.union(
            hubs_with_totals.select("node", "hub", F.col("gathered") - F.col("copies"))
        )
    )


def build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Build ``node, leader`` rows from ``signature, node`` rows, ignoring signatures with only one node."""
    node_ranges = signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return (
        skew_aware_join(
            signatures, node_ranges.filter("leader < last"), "signature", "inner"
        )
        .select("node", "leader")
        .distinct()
    )


def _join_shingle_sets(rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join on ``node``, broadcasting the narrow, materialized ``rows`` if small to avoid shuffling the larger sets."""
    return shingle_sets.join(broadcast_if_small(rows, MAX_BROADCAST_IDS), "node")


def _assign_hubs(
    members: DataFrame,
    shingle_sets: DataFrame,
    nearness: Fraction,
    max_task_shingles: int,
    store: Store,
) -> DataFrame:
    """Return ``node, copies, hub`` for nodes similar to an oversized group's leader; ``hub`` is the smallest such leader."""
    group_loads = members.groupBy("leader").agg(F.sum("load").alias("load"))
    oversized_groups = group_loads.filter(F.col("load") > max_task_shingles).select(
        "leader"
    )
    group_members = store(
        skew_aware_join(
            members.select("leader", "node", "copies"),
            oversized_groups,
            "leader",
            "inner",
        )
    )
    if group_members.isEmpty():
        return group_members.select(
            "node", "copies", F.col("leader").alias("hub")
        ).limit(0)
    leaders = _join_shingle_sets(
        group_members.filter("node = leader").select("node"), shingle_sets
    ).toDF("leader", "leader_shingles")
    pairs = skew_aware_join(
        _join_shingle_sets(group_members, shingle_sets), leaders, "leader", "inner"
    )
    matches = map_batches(
        pairs, _near_leader, "node long, copies long, leader long", nearness
    )
    return store(matches.groupBy("node", "copies").agg(F.min("leader").alias("hub")))


def assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate ``leader, node, hub, load`` rows once per ``tile``, which pairs their ``block`` with a ``partner`` block.

    Each candidate group is hash-partitioned into blocks of about ``block_load``. Every pair of blocks forms a
    tile, unless both belong to the group's largest hub.
    """
    hub_by_load = F.when(F.col("hub").isNotNull(), F.struct("load", "hub"))
    group_loads = (
        members.groupBy("leader", "hub")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(F.sum("load").alias("total"), F.max(hub_by_load).alias("main"))
    )
    main_hub_load = F.coalesce("main.load", F.lit(0))
    n_hub_blocks, n_other_blocks = (
        F.ceil(load / block_load)
        for load in (main_hub_load, F.col("total") - main_hub_load)
    )
    in_main_hub = F.col("hub") == F.col("main.hub")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_hub, n_other_blocks + F.pmod(node_hash, n_hub_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    partners = F.sequence(
        F.lit(0), n_other_blocks + F.when(in_main_hub, 0).otherwise(n_hub_blocks) - 1
    )
    return (
        skew_aware_join(
            members, group_loads.filter(n_other_blocks > 0), "leader", "inner"
        )
        .select(
            *members.columns, block.alias("block"), F.explode(partners).alias("partner")
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "leader", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
    )


def _meets_threshold(
    intersection_size: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return (
        intersection_size * threshold.denominator
        >= (size_sum - intersection_size) * threshold.numerator
    )


def _near_leader(
    batches: Iterator[pa.RecordBatch], nearness: Fraction
) -> Iterator[list]:
    for batch in arrays.split_batches(batches, "shingles"):
        pairs = zip(batch["shingles"].to_pylist(), batch["leader_shingles"].to_pylist())
        merged = (
            np.sort(np.frombuffer(left + right, np.uint64)) for left, right in pairs
        )
        is_match = [
            _meets_threshold(
                np.count_nonzero(hashes[1:] == hashes[:-1]), len(hashes), nearness
            )
            for hashes in merged
        ]
        yield batch.select(["node", "copies", "leader"]).filter(is_match).columns


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, count_links: bool
) -> Iterator[list]:
    for batch in arrays.align_batches_to_groups(
        arrays.split_batches(batches, "shingles"), "tile"
    ):
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for tile in (
            slice(*bounds) for bounds in pairwise(arrays.group_offsets(batch, "tile"))
        ):
            if (pair_mask := _candidate_pair_mask(batch[tile])).any():
                shingle_sets = _TileSets(batch[tile]["shingles"], threshold)
                _link_candidate_pairs(
                    shingle_sets,
                    pair_mask,
                    copies[tile],
                    roots[tile],
                    link_counts[tile],
                    count_links,
                )
        linked = np.flatnonzero(link_counts)
        yield [
            batch["node"].take(linked),
            batch["node"].take(roots[linked]),
            link_counts[linked],
        ]


def _candidate_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs to compare, excluding those covered by another tile, an earlier group or a shared hub."""
    pair_mask = np.triu(
        tile["partner"].to_numpy()[:, None] == tile["block"].to_numpy(), 1
    )
    if tile["hub"].null_count < len(tile):
        hubs = tile["hub"].dictionary_encode().indices
        pair_mask &= (
            hubs.fill_null(-1).to_numpy()[:, None] != hubs.fill_null(-2).to_numpy()
        )
    if len(earlier_leaders := tile["earlier"].flatten()) > 1:
        leaders, leader_indices = np.unique(
            earlier_leaders.to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(tile), len(leaders)), np.float32)
        membership[
            pc.list_parent_indices(tile["earlier"]).to_numpy(), leader_indices
        ] = 1
        pair_mask &= membership @ membership.T == 0
    return pair_mask


class _TileSets:
    """A tile's shingle sets, indexed for one-to-many comparison.

    Each set is also hashed into a parity bitmap. The Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference, which prunes most pairs without computing an intersection.
    """

    def __init__(self, packed: pa.Array, threshold: Fraction):
        elements, offsets = arrays.unpack_column(packed, np.uint64)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        distinct, self._numbers = np.unique(elements, return_inverse=True)
        self._marked_by = np.full(len(distinct), -1, np.int32)
        width = len(elements) // len(packed) // 8 + 1
        self._parity = np.zeros((len(packed), width), np.uint64)
        word_indices = arrays.offsets_to_row_indices(offsets) * width + (
            (elements >> np.uint64(33)).view(np.int64) * width >> 31
        )
        np.bitwise_xor.at(
            self._parity.ravel(),
            word_indices,
            np.uint64(1) << (elements & np.uint64(63)),
        )

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to set ``query`` meets the threshold."""
        size_sums = self._sizes[candidates] + self._sizes[query]
        hamming_distances = np.bitwise_count(
            self._parity[candidates] ^ self._parity[query]
        ).sum(axis=1, dtype=np.int64)
        passes_filter = _meets_threshold(
            (size_sums - hamming_distances) // 2, size_sums, self._threshold
        )
        if not passes_filter.any():
            return candidates[:0]
        candidates, sizes = (
            candidates[passes_filter],
            self._sizes[candidates[passes_filter]],
        )
        self._marked_by[self._numbers[self._starts[query] :][: self._sizes[query]]] = (
            query
        )
        is_shared = (
            self._marked_by.take(
                self._numbers.take(
                    arrays.concat_ranges(self._starts[candidates], sizes)
                )
            )
            == query
        )
        intersection_sizes = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            _meets_threshold(
                intersection_sizes, size_sums[passes_filter], self._threshold
            )
        ]


def _link_candidate_pairs(
    shingle_sets: _TileSets,
    pair_mask: np.ndarray,
    copies: np.ndarray,
    roots: np.ndarray,
    link_counts: np.ndarray,
    count_links: bool,
) -> None:
    """Compare the pairs in ``pair_mask``, updating component ``roots`` and copy-weighted ``link_counts`` in place."""
    for node in np.flatnonzero(pair_mask.any(axis=1)).tolist():
        linked = shingle_sets.similar(
            node,
            np.flatnonzero(
                pair_mask[node]
                if count_links
                else pair_mask[node] & (roots != roots[node])
            ),
        )
        if len(linked):
            link_counts[node] += copies[linked].sum()
            link_counts[linked] += copies[node]
            roots_to_merge = np.append(roots[linked], roots[node])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
