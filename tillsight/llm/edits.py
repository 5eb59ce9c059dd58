"""Vectorized, exact bounded edit distance checks and edit-tolerant MinHash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)

GRAM_BANDS = 96

_GRAM_LENGTH = 8
_GRAM_WEIGHTS = np.cumprod(np.full(_GRAM_LENGTH, GOLDEN_RATIO_64))
_SECTIONS = 4
_MULTIPLIERS = mix64(np.arange(1, GRAM_BANDS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_HISTOGRAM_BINS = 32
# Up to this limit, the exact search is cheaper than the n-gram prefilter.
_SMALL_EDIT_LIMIT = 16
# Target number of elements per vectorized operation.
_CELLS = 1 << 18


@dataclass(frozen=True)
class EditLimit:
    """Maximum edit distance: ``percent`` of the longer text's length or ``least`` edits, whichever is greater."""

    percent: int
    least: int

    def at(self, length: np.ndarray | int) -> np.ndarray:
        return np.maximum(length * self.percent // 100, self.least)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _hash_grams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the n-gram starting at each character, zero-padding past the end of each text."""
    lengths = np.diff(offsets)
    grams = np.zeros(len(codes), np.uint64)
    for shift in range(_GRAM_LENGTH):
        shifted = np.roll(codes, -shift)
        for tail_offset in range(1, shift + 1):
            shifted[offsets[1:][lengths >= tail_offset] - tail_offset] = 0
        grams += shifted
        grams *= GOLDEN_RATIO_64
    return grams


def _occurrence_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run of equal values."""
    positions = np.arange(len(sorted_values))
    return positions - np.maximum.accumulate(positions * run_start_mask(sorted_values))


def gram_bands(texts: pa.Array) -> np.ndarray:
    """Compute ``GRAM_BANDS`` signatures per non-null text, each combining an 8-gram MinHash from every quarter.

    An edit only changes nearby n-grams, so the probability of sharing a signature depends on the edit rate rather
    than the edit count. A passage shared by unrelated texts rarely spans all four quarters.
    """
    codes, offsets = _code_points(texts)
    lengths = np.diff(offsets)
    grams = _hash_grams(codes, offsets)
    starts = (
        offsets[:-1, None] + lengths[:, None] * np.arange(_SECTIONS) // _SECTIONS
    ).ravel()
    bounds = np.append(starts, len(codes))

    # Treat each occurrence of an n-gram as distinct; otherwise a few edits would dominate a repetitive text.
    keys = np.sort(
        offsets_to_row_indices(bounds) << 32 | (grams >> np.uint64(32)).view(np.int64)
    )
    hashes = mix64(
        (_occurrence_indices(keys) << 32 | keys & 0xFFFFFFFF).view(np.uint64)
    ).astype(np.uint32)

    minhashes = np.zeros((GRAM_BANDS, len(starts)), np.uint64)
    nonempty = np.flatnonzero(np.diff(bounds))
    for band, multiplier in zip(minhashes, _MULTIPLIERS):
        band[nonempty] = np.minimum.reduceat(hashes * multiplier, starts[nonempty])
    signatures = _MULTIPLIERS.astype(np.uint64)
    for section in range(_SECTIONS):
        signatures = mix64(
            signatures * GOLDEN_RATIO_64 + minhashes[:, section::_SECTIONS].T
        )
    return signatures.view(np.int64)


class EditDistanceMatcher:
    """Check pairs of non-null texts against an edit distance ``limit``."""

    def __init__(self, texts: pa.Array, limit: EditLimit):
        self._codes, offsets = _code_points(texts)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._limit = limit
        bin_indices = (
            offsets_to_row_indices(offsets) * _HISTOGRAM_BINS
            + self._codes % _HISTOGRAM_BINS
        )
        self._tallies = (
            np.bincount(bin_indices, minlength=len(texts) * _HISTOGRAM_BINS)
            .astype(np.int32)
            .reshape(-1, _HISTOGRAM_BINS)
        )
        self._gram_sets: dict[int, np.ndarray] = {}

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of text indices, return whether the Levenshtein distance in code points is within the limit."""
        limits = self._limit.at(np.maximum(self._lengths[left], self._lengths[right]))
        # An edit changes at most two character histogram bins by one each, or one bin and the length.
        histogram_diffs = np.abs(self._tallies[left] - self._tallies[right]).sum(axis=1)
        candidates = np.flatnonzero(
            histogram_diffs + np.abs(self._lengths[left] - self._lengths[right])
            <= 2 * limits
        )
        passes_filter = [
            limits[i] <= _SMALL_EDIT_LIMIT
            or self._fewest_edits(left[i], right[i]) <= limits[i]
            for i in candidates
        ]
        is_match, candidates = (
            np.zeros(len(left), bool),
            candidates[np.array(passes_filter, bool)],
        )
        candidates = candidates[np.argsort(limits[candidates])]
        batch_ids = np.cumsum(limits[candidates] + 3) // _CELLS
        for batch in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
            is_match[batch] = self._within(left[batch], right[batch], limits[batch])
        return is_match

    def _fewest_edits(self, left: int, right: int) -> float:
        """Return a lower bound on the distance: an edit removes at most ``_GRAM_LENGTH`` n-grams unique to ``left``."""
        left_grams = self._gram_set(left)
        combined_grams = np.concatenate([self._gram_set(left), self._gram_set(right)])
        intersection_size = len(combined_grams) - np.count_nonzero(
            run_start_mask(np.sort(combined_grams))
        )
        return (len(left_grams) - intersection_size) / _GRAM_LENGTH

    def _gram_set(self, text_index: int) -> np.ndarray:
        if text_index not in self._gram_sets:
            codes = np.append(
                self._codes[self._starts[text_index] :][: self._lengths[text_index]],
                np.uint64(0),
            )
            grams = np.sort(
                (np.convolve(codes, _GRAM_WEIGHTS) >> np.uint64(32)).astype(np.uint32)
            )
            # Treat each occurrence as distinct, since repetitive texts differ mostly in their n-gram counts.
            grams = np.sort(grams + _occurrence_indices(grams).astype(np.uint32))
            self._gram_sets[text_index] = grams[run_start_mask(grams)]
        return self._gram_sets[text_index]

    def _within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair is within its edit limit using Ukkonen's (1985) algorithm.

        ``frontier`` holds the furthest position in the left text reached on each diagonal with ``edits`` edits.
        A diagonal stays active only while the remaining edit budget can reach the end of both texts.
        ``limits`` must be sorted in ascending order, and each must be at least its pair's length difference.
        """
        length_diffs = self._lengths[right] - self._lengths[left]
        # The outermost diagonals are never active; they act as padding between pairs.
        margins = (limits - np.abs(length_diffs)) // 2 + 1
        min_diags = np.minimum(length_diffs, 0) - margins
        offsets = lengths_to_offsets(np.abs(length_diffs) + 2 * margins + 1)
        pair_ids = offsets_to_row_indices(offsets)
        diags = concat_ranges(min_diags, np.diff(offsets))
        targets = offsets[:-1] + length_diffs - min_diags
        min_edits, max_edits = np.array(
            [np.abs(diags), limits[pair_ids] - np.abs(diags - length_diffs[pair_ids])],
            np.int32,
        )
        left_starts = self._starts[left][pair_ids]
        right_starts = self._starts[right][pair_ids] + diags
        ends = np.minimum(
            self._lengths[left][pair_ids], self._lengths[right][pair_ids] - diags
        )

        is_match = np.zeros(len(left), bool)
        frontier = np.full(len(pair_ids), -1)
        edits = 0
        while len(pending := np.flatnonzero(~is_match & (edits <= limits))):
            span = slice(offsets[pending[0]], offsets[pending[-1] + 1])
            active = span.start + np.flatnonzero(
                (min_edits[span] <= edits) & (edits <= max_edits[span])
            )
            end = ends[active]
            start = np.minimum(
                np.maximum(
                    np.maximum(frontier[active], frontier[active + 1]) + 1,
                    frontier[active - 1],
                ),
                end,
            )
            frontier[active] = start + self._agreeing(
                left_starts[active] + start, right_starts[active] + start, end - start
            )
            if len(
                matched := pending[frontier[targets[pending]] == ends[targets[pending]]]
            ):
                is_match[matched] = True
                max_edits[
                    concat_ranges(
                        offsets[matched], offsets[matched + 1] - offsets[matched]
                    )
                ] = -1
            edits += 1
        return is_match

    def _agreeing(
        self, left_starts: np.ndarray, right_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length at each pair of start offsets, capped at ``max_lengths``."""
        if not max_lengths.any():
            return max_lengths
        equal = (
            self._codes.take(left_starts, mode="clip")
            == self._codes.take(right_starts, mode="clip")
        ) & (max_lengths > 0)
        prefix_lengths, active, width = (
            equal.astype(np.int64).ravel(),
            np.flatnonzero(equal),
            1,
        )
        while len(active):
            width = max(2, min(3 * width, _CELLS // len(active)))
            offsets = prefix_lengths[active, None] + np.arange(width)
            left, right = (
                self._codes.take(starts.take(active)[:, None] + offsets, mode="clip")
                for starts in (left_starts, right_starts)
            )
            mismatches = left != right
            has_mismatch = mismatches.any(axis=1)
            prefix_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), width
            )
            active = active[
                ~has_mismatch & (prefix_lengths[active] < max_lengths.take(active))
            ]
        return np.minimum(prefix_lengths.reshape(max_lengths.shape), max_lengths)
