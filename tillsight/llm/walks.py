"""The randomised edit-distance embedding of Chakraborty, Goldenberg and Koucký (2016), with bit sampling.

At each step, a random walk emits the current character and advances if a random bit, determined by
the step and the character, is set. All texts share the random bits, so walks misaligned by an edit
eventually resynchronise: a small edit distance gives a small Hamming distance between the output
strings. Each walk is sampled at steps spread over its whole length, producing one bit per sample.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    GOLDEN_RATIO_64,
    block_bounds,
    mix64,
    lengths_to_offsets,
)

NUM_WALKS = 4
BITS_PER_WALK = 128

_RANDOM_TABLE_SIZE = 1 << 16
_NUM_CODE_POINTS = 0x110000
_STRIDE = 128
_BLOCK_BYTES = 6 << 20
_BLOCK_TEXTS = 4096
# With fewer active texts than this, a plain loop is faster than vectorised operations.
_MIN_VECTORISED_TEXTS = 6


class EditEmbedding:
    """An edit-distance embedding whose random tables and sample steps are derived from ``seed``."""

    def __init__(self, seed: int):
        def random_uint64(stream_id: int, count: int) -> np.ndarray:
            return mix64(
                mix64(np.full(count, (seed * 8 + stream_id) % 2**64, np.uint64))
                + np.arange(count, dtype=np.uint64)
            )

        # Each character and each walk has its own offset into one circular table of random bits.
        set_bits = np.flatnonzero(
            np.tile(random_uint64(1, _RANDOM_TABLE_SIZE) & np.uint64(1), 2)
        )
        self._ticks_to_heads = (
            set_bits[np.searchsorted(set_bits, np.arange(_RANDOM_TABLE_SIZE))]
            - np.arange(_RANDOM_TABLE_SIZE)
            + 1
        ).astype(np.uint8)
        self._tape_places = random_uint64(2, _NUM_CODE_POINTS).astype(np.uint16)
        self._walk_starts = random_uint64(3, NUM_WALKS).astype(np.uint16)

        # Jump consistent hashing (Lamping and Veach, 2014): each sample uses the last jump point the walk reaches.
        # That step is uniform over a walk of any length, and walks of similar length almost always share it.
        uniform = (
            (random_uint64(4, 96 * NUM_WALKS * BITS_PER_WALK) >> np.uint64(11)) + 1
        ) / 2.0**53
        jump_points = [np.zeros((NUM_WALKS, BITS_PER_WALK))]
        for draw in uniform.reshape(-1, NUM_WALKS, BITS_PER_WALK):
            jump_points.append(
                np.minimum(np.floor((jump_points[-1] + 1) / draw), 2.0**60)
            )
        self.ladders = np.stack(jump_points, axis=-1).astype(np.int64)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the sampled bits of each non-null text as a hex string, concatenated in walk order."""
        hex_digests = []
        for start in range(0, len(texts), _BLOCK_TEXTS):
            batch = texts.slice(start, _BLOCK_TEXTS)
            for bounds in block_bounds(batch, _BLOCK_BYTES):
                hex_digests += [
                    bits.tobytes().hex()
                    for bits in self._sampled_bits(batch.slice(*bounds))
                ]
        return pa.array(hex_digests, pa.string())

    def symbols(self, text: str) -> np.ndarray:
        return self._tape_places.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def stays(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character, vectorised across texts."""
        step_counts = np.empty((len(symbols), NUM_WALKS), np.uint8)
        cursors, ends = offsets[:-1], offsets[1:]
        states = np.tile(self._walk_starts, (len(cursors), 1))
        while np.count_nonzero(active := cursors < ends) >= _MIN_VECTORISED_TEXTS:
            cursors = cursors[active]
            ends = ends[active]
            states = states[active]
            positions = cursors + np.arange(_STRIDE)[:, None]
            chunk_symbols = np.repeat(
                symbols.take(positions, mode="clip"), NUM_WALKS, axis=1
            )
            state = states.ravel()
            chunk_steps = np.empty(chunk_symbols.shape, np.uint8)
            for symbol, steps in zip(chunk_symbols, chunk_steps):
                state += self._ticks_to_heads.take(
                    symbol + state, out=steps, mode="wrap"
                )
            in_bounds = (positions < ends).T
            step_counts.view(f"u{NUM_WALKS}").ravel()[positions.T[in_bounds]] = (
                chunk_steps.view(f"u{NUM_WALKS}").T[in_bounds]
            )
            cursors = cursors + _STRIDE
        for start, stop, text_states in zip(
            cursors[active], ends[active], states[active].tolist()
        ):
            for walk, state in enumerate(text_states):
                step_counts[start:stop, walk] = self._walk_alone(
                    symbols[start:stop], state
                )
        return step_counts

    def _walk_alone(self, symbols: np.ndarray, state: int) -> np.ndarray:
        step_table = self._ticks_to_heads.tobytes()
        index_mask = _RANDOM_TABLE_SIZE - 1
        step_counts = bytearray()
        for symbol in memoryview(symbols):
            steps = step_table[(state + symbol) & index_mask]
            state += steps
            step_counts.append(steps)
        return np.frombuffer(step_counts, np.uint8)

    def _sampled_bits(self, texts: pa.Array) -> np.ndarray:
        chunk_bounds = list(block_bounds(texts, 1 << 17))
        symbols = np.concatenate(
            [
                self.symbols("".join(texts.slice(*bounds).to_pylist()))
                for bounds in chunk_bounds
            ]
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        step_counts = self.stays(symbols, offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), NUM_WALKS, BITS_PER_WALK), np.uint8)
        step_offsets = np.zeros(
            len(symbols) + 1, np.int32 if len(symbols) < 1 << 24 else np.int64
        )
        for walk, jump_sequences in enumerate(self.ladders):
            step_offsets[1:] = step_counts[:, walk]
            np.cumsum(step_offsets, out=step_offsets)
            starts, lengths = (
                step_offsets[offsets[non_empty]],
                np.diff(step_offsets[offsets])[non_empty],
            )
            sample_steps = np.column_stack(
                [jumps[np.searchsorted(jumps, lengths) - 1] for jumps in jump_sequences]
            )
            symbol_indices = (
                np.searchsorted(
                    step_offsets,
                    (starts[:, None] + sample_steps).astype(step_offsets.dtype),
                    "right",
                )
                - 1
            )
            sample_ids = (sample_steps * NUM_WALKS + walk) * BITS_PER_WALK + np.arange(
                BITS_PER_WALK
            )
            bits[non_empty, walk] = mix64(
                sample_ids.view(np.uint64) * GOLDEN_RATIO_64 + symbols[symbol_indices]
            ) & np.uint64(1)
        return np.packbits(bits, axis=-1)


@lru_cache(maxsize=2)
def embedding_for(seed: int) -> EditEmbedding:
    """Return the embedding for ``seed``, cached per worker."""
    return EditEmbedding(seed)
