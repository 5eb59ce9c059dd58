"""Task-local utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to uint64 values so that each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    for _ in range(2):
        values *= _MIX_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking runs of length one, given the output of ``run_start_mask``."""
    return is_run_start & np.roll(is_run_start, -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_column(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of a column created by ``pack_column``."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single binary value to avoid per-element overhead in Spark."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (start row, row count) for consecutive blocks of up to ``block_bytes``; a longer text gets its own block."""
    # Freeing one large untouched array makes the C allocator reuse memory for later temporaries instead of remapping each.
    np.empty(30 << 20, np.uint8)
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield start, end - start
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to keep intermediate arrays small."""
    for batch in batches:
        for bounds in block_bounds(batch[column], block_bytes):
            yield batch.slice(*bounds)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no group spans a batch boundary. The caller must bound group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(batch, *keys)[-2])
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the group offsets of a batch sorted by non-null numeric keys."""
    is_group_start = np.logical_or.reduce(
        [run_start_mask(batch[key].to_numpy()) for key in keys]
    )
    return np.append(np.flatnonzero(is_group_start), len(batch))
