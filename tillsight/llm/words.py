"""Vectorised tokenization of text batches into 64-bit word hashes, with no Python loop over words."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    LOW_BYTE_MASKS,
    flatten_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spaced(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets with ``padding`` zeros after each text, so that windows do not span texts."""
        offsets = lengths_to_offsets(self.counts + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        return padded, offsets


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace and hash the tokens. Nulls produce no tokens."""
    return _hash_words(*to_terminated_bytes(texts, _WHITESPACE_TABLE))


def tokenize_words(texts: pa.Array) -> HashedWords:
    """Hash lowercased words, excluding ASCII, Latin-1 and typographic punctuation. Nulls produce no tokens."""
    return _hash_words(*_to_normalised_bytes(texts))


def tokenize_with_stems(
    texts: pa.Array, stem_bytes: Iterable[int]
) -> tuple[HashedWords, list[HashedWords]]:
    """Return the ``tokenize_words`` result and, for each length in ``stem_bytes``, prefix hashes of longer words.

    A prefix hashes the same as the identical whole word, so a word and its inflections share a hash.
    """
    data, offsets = _to_normalised_bytes(texts)
    starts, lengths = find_word_spans(data)

    def hash_tokens(span_starts: np.ndarray, span_lengths: np.ndarray) -> HashedWords:
        return HashedWords(
            hash_spans(data, span_starts, span_lengths),
            np.searchsorted(span_starts, offsets),
        )

    starts_by_size = {size: starts[lengths > size] for size in stem_bytes}
    return hash_tokens(starts, lengths), [
        hash_tokens(stem_starts, np.full(len(stem_starts), size))
        for size, stem_starts in starts_by_size.items()
    ]


def _to_normalised_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_terminated_bytes(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
    latin1_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    typographic_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    data[latin1_starts[:, None] + np.arange(2)] = SPACE
    data[typographic_starts[:, None] + np.arange(3)] = SPACE
    return data, offsets


def to_terminated_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a writable buffer of the space-terminated texts, translated by ``table``, and their offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts, empty, space, null_handling="replace")
    )
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of non-space bytes."""
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = concat_ranges(1, extra_chunk_counts) << 3
    chunks = windows[starts[span_indices] + chunk_offsets] & LOW_BYTE_MASKS.take(
        lengths[span_indices] - chunk_offsets, mode="clip"
    )
    np.add.at(
        hashes, span_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    )
    return hashes


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    starts, lengths = find_word_spans(data)
    return HashedWords(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )
