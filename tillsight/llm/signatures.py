"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets of similar size that meet a Jaccard threshold differ in at most ``k`` elements. The domain is
partitioned into slightly more than ``k / 2`` groups of three parts each, so some group contains at most
one difference and two of its three parts match exactly. A set's signatures are its projections onto
every such pair of parts.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillsight.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_PARTS = 3
# Groups per tolerated difference. The minimum is 0.5; the surplus allows pruning unselective signatures.
_GROUPS_PER_DIFFERENCE = 0.56


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent`` / 100."""

    percent: int

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets fall in the same band or in adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(self.percent, 99))
        return np.array(upper_bounds)

    def signatures(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and signatures for non-empty sets of hashes, in each set's band and the band below."""
        bands = np.searchsorted(self.band_tops, np.diff(offsets))
        same_band = self._in_bands(elements, offsets, bands)
        lower_band = self._in_bands(elements, offsets, bands - 1)
        return np.concatenate([same_band[0], lower_band[0]]), np.concatenate(
            [same_band[1], lower_band[1]]
        )

    def _in_bands(
        self, elements: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_differences = self.band_tops[bands] * (100 - self.percent) // self.percent
        group_counts = np.ceil((max_differences + 1) * _GROUPS_PER_DIFFERENCE).astype(
            np.int64
        )
        part_counts = _PARTS * group_counts
        element_set_indices = offsets_to_row_indices(offsets)
        part_offsets = lengths_to_offsets(part_counts)
        part_indices = part_offsets[element_set_indices] + (
            (elements >> np.uint64(33)).view(np.int64)
            * part_counts[element_set_indices]
            >> 31
        )

        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_sums, part_indices, elements)
        set_indices = offsets_to_row_indices(part_offsets)
        subset_indices = concat_ranges(0, part_counts)
        signatures = _leave_one_out_sums(part_sums) + mix64(
            bands[set_indices].view(np.uint64) * GOLDEN_RATIO_64
            + subset_indices.view(np.uint64)
        )

        # Prefix filtering: similar sets share at least 2 * group_counts - max_differences signatures, so under a
        # global ordering each set can drop one fewer than that. Drop the signatures covering the fewest elements,
        # since unrelated sets tend to share them.
        element_counts = np.minimum(
            _leave_one_out_sums(np.bincount(part_indices, minlength=len(part_sums))),
            255,
        )
        order = np.argsort((set_indices << 8) - element_counts, kind="stable")
        selected_indices = order[
            subset_indices
            < (part_counts - (2 * group_counts - max_differences - 1))[set_indices]
        ]
        return set_indices[selected_indices], signatures[selected_indices]


def _leave_one_out_sums(parts: np.ndarray) -> np.ndarray:
    """Return, for each part, the sum of the other parts in its group."""
    groups = parts.reshape(-1, _PARTS)
    return (groups.sum(axis=1, keepdims=True) - groups).ravel()
