"""Executor-side operations on a block of training rows: bin features and aggregate residuals by node and bin."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np

# Per-row arrays: ``codes``, ``target``, ``margin`` and, optionally, ``weight`` and ``draws`` (subsampling masks).
Block = dict[str, np.ndarray]
# Location of a feature's bin in a row's packed codes: (code index, bit offset, bit width).
BitField = tuple[int, int, int]
# Maps each internal node to (feature index, last left bin). The root is 1, and node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]

ROWS, WEIGHT, RESIDUAL = range(3)
# Features that share a code are aggregated in one pass. Histograms for wider codes would not fit in the CPU cache.
_CODE_BITS = 12


def allocate_bit_fields(thresholds: Sequence[np.ndarray]) -> list[BitField]:
    """Assign each feature a bit field, using first-fit decreasing packing to reduce the number of codes."""
    widths = [len(feature_thresholds).bit_length() for feature_thresholds in thresholds]
    used_bits, fields = [0] * len(widths), {}
    for index in sorted(range(len(widths)), key=lambda index: -widths[index]):
        code = next(
            code
            for code, bits in enumerate(used_bits)
            if bits + widths[index] <= _CODE_BITS
        )
        fields[index] = (code, used_bits[code], widths[index])
        used_bits[code] += widths[index]
    return [fields[index] for index in range(len(widths))]


def encode(
    columns: Sequence[np.ndarray],
    thresholds: Sequence[np.ndarray],
    fields: Sequence[BitField],
) -> np.ndarray:
    """Bin the features and bit-pack them into codes. A value's bin index is the number of thresholds it exceeds."""
    codes = np.zeros((max(fields)[0] + 1, len(columns[0])), np.uint16)
    for values, feature_thresholds, (code, shift, _) in zip(
        columns, thresholds, fields
    ):
        bins = len(feature_thresholds) - (values <= feature_thresholds[:, None]).view(
            np.uint8
        ).sum(axis=0, dtype=np.uint8)
        codes[code] |= bins.astype(np.uint16) << shift
    return codes


def histograms(
    block: Block,
    fields: Sequence[BitField],
    splits: Splits,
    nodes: Sequence[int],
    tree_no: int,
    log_loss: bool,
) -> np.ndarray:
    """Aggregate ``ROWS``, ``WEIGHT`` and weighted ``RESIDUAL`` by feature and bin for each leaf in ``nodes``."""
    sums = np.zeros(
        (len(nodes), 3, len(fields), max(2, *(1 << bits for _, _, bits in fields)))
    )
    sample_mask = (
        block["draws"][tree_no // 8] & (128 >> tree_no % 8) > 0
        if "draws" in block
        else _all_rows_mask(block)
    )
    leaf_masks = _iter_leaf_masks(block["codes"], fields, splits, sample_mask)
    rows_by_node = {
        node: np.flatnonzero(row_mask) for node, row_mask in leaf_masks if node in nodes
    }
    row_indices = np.concatenate([rows_by_node[node] for node in nodes])
    offsets = np.repeat(
        np.arange(len(nodes)) << _CODE_BITS, [len(rows_by_node[node]) for node in nodes]
    )
    residual = _compute_residuals(
        block["target"].take(row_indices),
        block["margin"].take(row_indices),
        tree_no,
        log_loss,
    )
    weight = block["weight"].take(row_indices) if "weight" in block else None
    measures = [None, residual] if weight is None else [None, weight, weight * residual]
    for code, feature_indices in groupby(
        sorted(range(len(fields)), key=fields.__getitem__),
        lambda index: fields[index][0],
    ):
        keys = offsets + block["codes"][code].take(row_indices)
        joint_histogram = np.array(
            [
                np.bincount(keys, measure, len(nodes) << _CODE_BITS)
                for measure in measures
            ],
            float,
        )
        for index in feature_indices:
            num_bins = 1 << fields[index][2]
            joint_histogram = joint_histogram.reshape(
                len(measures), len(nodes), -1, num_bins
            )
            # For unweighted data, the row count is also used as the weight.
            sums[:, :, index, :num_bins] = np.einsum("mnrb->nmb", joint_histogram)[
                :, [0, -2, -1]
            ]
            joint_histogram = np.einsum("mnrb->mnr", joint_histogram)
    return sums


def advanced(
    block: Block, fields: Sequence[BitField], splits: Splits, steps: Mapping[int, float]
) -> Block:
    """Return a new block with each row's margin incremented by its leaf's value in ``steps``."""
    margin = block["margin"].copy()
    for node, row_mask in _iter_leaf_masks(
        block["codes"], fields, splits, _all_rows_mask(block)
    ):
        margin[np.flatnonzero(row_mask)] += steps[node]
    return block | {"margin": margin}


def _all_rows_mask(block: Block) -> np.ndarray:
    return np.ones(len(block["margin"]), bool)


def _iter_leaf_masks(
    codes: np.ndarray,
    fields: Sequence[BitField],
    splits: Splits,
    row_mask: np.ndarray,
    node: int = 1,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf under ``node`` with the subset of ``row_mask`` that is routed to it."""
    if node not in splits:
        yield node, row_mask
        return
    feature_index, split_bin = splits[node]
    code, shift, bits = fields[feature_index]
    left_mask = row_mask & (
        codes[code] & ((1 << bits) - 1 << shift) <= split_bin << shift
    )
    yield from _iter_leaf_masks(codes, fields, splits, left_mask, 2 * node)
    yield from _iter_leaf_masks(
        codes, fields, splits, row_mask ^ left_mask, 2 * node + 1
    )


def _compute_residuals(
    target: np.ndarray, margin: np.ndarray, tree_no: int, log_loss: bool
) -> np.ndarray:
    """Return the pseudo-residuals: the target for the first tree, and the negative loss gradient for later trees."""
    if tree_no == 0:
        return target.astype(float)
    with np.errstate(over="ignore"):
        return (
            4 * target / (1 + np.exp(2 * target * margin))
            if log_loss
            else 2 * (target - margin)
        )
