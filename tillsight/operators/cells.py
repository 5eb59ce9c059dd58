"""NumPy routines that nearest-neighbour search tasks run on a single batch or cell.

The space is partitioned by a k-d tree, stored as an array of ``NODE_DTYPE`` records with the root
first. A point is routed to child ``left`` if it is below the split threshold and to ``left + 1``
otherwise. Leaf nodes are called cells.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_DTYPE = np.dtype(
    [("axis", np.int32), ("threshold", np.float64), ("left", np.int32)]
)
LEAF_NODE = (0, 0.0, -1)

# Relative tolerance on distance bounds, so that rounding errors never exclude a tied neighbour.
_DISTANCE_TOLERANCE = 1e-9
_DISTANCES_PER_BATCH = 2_000_000
_BRANCHES_PER_BATCH = 32_768


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def serialise_table(table: pa.Table) -> bytes:
    """Serialise a table to compressed Arrow IPC bytes, which Spark can shuffle as one opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialise_table(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def build_kd_tree(sample: np.ndarray, max_cell_size: int, least: int) -> np.ndarray:
    """Build a k-d tree with at least ``least`` and, where possible, at most ``max_cell_size`` sample points per cell."""
    nodes, stack = [LEAF_NODE], [(0, sample)]
    while stack:
        node_id, points = stack.pop()
        split = (
            _find_median_split(points, least) if len(points) > max_cell_size else None
        )
        if split:
            left_mask = points[:, split[0]] < split[1]
            nodes[node_id] = (*split, len(nodes))
            stack += [
                (len(nodes), points[left_mask]),
                (len(nodes) + 1, points[~left_mask]),
            ]
            nodes += [LEAF_NODE, LEAF_NODE]
    return np.array(nodes, NODE_DTYPE)


def _find_median_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Find the split between distinct values closest to the median of the highest-variance splittable axis."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= least) & (candidates <= len(values) - least)
        ]
        if len(candidates):
            split_idx = candidates[np.abs(2 * candidates - len(values)).argmin()]
            midpoint = (values[split_idx - 1] + values[split_idx]) / 2
            return axis, (
                midpoint if midpoint > values[split_idx - 1] else values[split_idx]
            )
    return None


def attach_subtrees(tree: np.ndarray, subtrees: dict[int, np.ndarray]) -> np.ndarray:
    """Replace cells with the subtrees that partition them further."""
    parts, node_count = [tree.copy()], len(tree)
    for cell_id, subtree in sorted(subtrees.items()):
        reindexed = subtree.copy()
        reindexed["left"][reindexed["left"] >= 0] += node_count - 1
        parts[0][cell_id] = reindexed[0]
        parts.append(reindexed[1:])
        node_count += len(reindexed) - 1
    return np.concatenate(parts)


def assign_cells(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the ID of the cell that contains each point."""
    node_ids = np.zeros(len(points), np.int32)
    while len(active_idx := np.flatnonzero(tree["left"][node_ids] >= 0)):
        nodes = tree[node_ids[active_idx]]
        node_ids[active_idx] = nodes["left"] + (
            points[active_idx, nodes["axis"]] >= nodes["threshold"]
        )
    return node_ids


def find_cells_within_radius(
    tree: np.ndarray, points: np.ndarray, radii: np.ndarray, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point indexes, cell IDs) for up to ``max_cells`` nearest cells within each point's radius."""
    batch_size = max(1, _BRANCHES_PER_BATCH // max_cells)
    starts = range(0, len(points), batch_size)
    point_idx, cell_ids = zip(
        *(
            _traverse_tree(
                tree, points[i : i + batch_size], radii[i : i + batch_size], max_cells
            )
            for i in starts
        )
    )
    return np.concatenate(
        [indexes + i for indexes, i in zip(point_idx, starts)]
    ), np.concatenate(cell_ids)


def _traverse_tree(
    tree: np.ndarray, points: np.ndarray, radii: np.ndarray, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the tree, keeping each point's ``max_cells`` nearest branches within its radius.

    The pruning is exact because the distance to a branch equals the distance to its nearest cell.
    """
    max_sq_distances = radii**2 * (1 + _DISTANCE_TOLERANCE)
    # ``sq_offsets`` holds the squared distance, per axis, from the point to the node's bounding box.
    point_idx = np.arange(len(points))
    node_ids = np.zeros(len(points), np.int32)
    sq_offsets = np.zeros_like(points)
    while len(active_idx := np.flatnonzero(tree["left"][node_ids] >= 0)):
        nodes = tree[node_ids[active_idx]]
        far_sq_offsets = sq_offsets[active_idx]
        offset = points[point_idx[active_idx], nodes["axis"]] - nodes["threshold"]
        far_sq_offsets[np.arange(len(active_idx)), nodes["axis"]] = offset**2
        node_ids[active_idx] = nodes["left"] + (offset >= 0)
        point_idx = np.concatenate([point_idx, point_idx[active_idx]])
        node_ids = np.concatenate([node_ids, nodes["left"] + (offset < 0)])
        sq_offsets = np.concatenate([sq_offsets, far_sq_offsets])
        sq_distances = sq_offsets.sum(axis=1)
        in_radius = np.flatnonzero(sq_distances <= max_sq_distances[point_idx])
        in_radius = in_radius[
            np.lexsort((sq_distances[in_radius], point_idx[in_radius]))
        ]
        nearest = in_radius[
            np.arange(len(in_radius))
            - np.searchsorted(point_idx[in_radius], point_idx[in_radius])
            < max_cells
        ]
        point_idx = point_idx[nearest]
        node_ids = node_ids[nearest]
        sq_offsets = sq_offsets[nearest]
    return point_idx, node_ids


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each query's ``k`` nearest points, breaking ties by lowest index.

    A matrix product selects the candidates, and exact distances are then computed for those only.
    """
    k = min(k, len(points))
    centroid = points.mean(axis=0)
    centred_points = points - centroid
    sq_norms = (centred_points**2).sum(axis=1)
    indexes, distances = [], []
    for batch in np.array_split(
        queries, 1 + len(queries) * len(points) // _DISTANCES_PER_BATCH
    ):
        centred_queries = batch - centroid
        scores = -2 * centred_queries @ centred_points.T
        scores += sq_norms
        tolerance = _DISTANCE_TOLERANCE * (
            (centred_queries**2).sum(axis=1) + sq_norms.max()
        )
        kth_score = np.partition(scores, k - 1, axis=1)[:, k - 1]
        query_idx, point_idx = np.divmod(
            np.flatnonzero(scores <= (kth_score + tolerance)[:, None]), len(points)
        )
        exact_distances = np.sqrt(
            ((batch[query_idx] - points[point_idx]) ** 2).sum(axis=1)
        )
        sort_order = np.lexsort((point_idx, exact_distances, query_idx))
        top_k = sort_order[
            np.searchsorted(query_idx, np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        indexes.append(point_idx[top_k])
        distances.append(exact_distances[top_k])
    return np.concatenate(indexes), np.concatenate(distances)
