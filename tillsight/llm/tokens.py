"""Encode texts as token ids using a Hugging Face ``tokenizers`` definition.

Tokenization takes about one second per megabyte, nearly all of it spent on previously seen words.
If the tokenizer encodes each word independently, each worker keeps a fixed-size cache of token ids
per word and calls the tokenizer only on cache misses.
"""

import string
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillsight.llm.arrays import lengths_to_offsets, concat_ranges
from tillsight.llm.words import hash_spans, to_terminated_bytes, find_word_spans
from tillsight.llm.worker_memory import kept_during_step

type Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Detect tokenizers that cannot use the word cache: those that preserve case or whitespace, or merge across words.
_PROBE_TEXTS = [
    "The cat sat, and It's  HERE.\nOf the\tend;\r\nNew York: yes! Why?\x0b\x0cÉté 12.5 ",
    " a",
    "a.b, c",
    "",
]


@kept_during_step
def encoder_for(definition: str) -> Encoder:
    """Return a function that encodes texts as uint32 token ids and offsets, without adding special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    direct_encoder = partial(_encode_texts, tokenizer)
    cached_encoder = WordCache(tokenizer).encode
    probes = pa.array(_PROBE_TEXTS)
    return (
        cached_encoder
        if all(map(np.array_equal, direct_encoder(probes), cached_encoder(probes)))
        else direct_encoder
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _encode(tokenizer, texts.to_pylist())


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, 256)
    )
    ids = [encoding.ids for batch in batches for encoding in batch]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets


class WordCache:
    """Direct-mapped cache of token ids, keyed by 64-bit word hash.

    A slot collision evicts the existing entry. The whole cache is cleared when the token id pool is full.
    """

    def __init__(
        self, tokenizer: Tokenizer, slot_bits: int = 21, pool_ids: int = 1 << 22
    ):
        self._tokenizer = tokenizer
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits,
            [("word", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._pool_ids = pool_ids
        self._pool = np.empty(2 * pool_ids, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > self._pool_ids:
            self._slots[:], self._used = 0, 0
        data, offsets = to_terminated_bytes(texts, _WHITESPACE_TO_SPACE)
        starts, lengths = _independent_spans(data)
        word_hashes = hash_spans(data, starts, lengths)
        slots = (word_hashes >> self._shift).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["word"] != word_hashes)
        _, first_indices, inverse_indices = np.unique(
            word_hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        content = data.tobytes()
        new_words = [
            content[start : start + length].decode()
            for start, length in zip(
                starts[unique_misses].tolist(), lengths[unique_misses].tolist()
            )
        ]
        self._slots[slots[unique_misses]] = new_entries = self._learn(
            word_hashes[unique_misses], new_words
        )
        entries[misses] = new_entries[inverse_indices]
        counts = entries["count"].astype(np.int64)
        return (
            self._pool.take(concat_ranges(entries["start"], counts)),
            lengths_to_offsets(counts)[np.searchsorted(starts, offsets)],
        )

    def _learn(self, word_hashes: np.ndarray, words: list[str]) -> np.ndarray:
        ids, offsets = _encode(self._tokenizer, words)
        pool_start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[pool_start : self._used] = ids
        return np.rec.fromarrays(
            [word_hashes, pool_start + offsets[:-1], np.diff(offsets)],
            self._slots.dtype,
        )


def _independent_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans, splitting off trailing punctuation and lowercasing initial letters of ``data`` in place.

    This halves the number of distinct words. Only ASCII is affected, so Unicode normalization sees the
    same characters as in the full text.
    """
    starts, lengths = find_word_spans(data)
    data[starts[_IS_LETTER.take(data[starts]) & (data[starts + 1] < 128)]] |= 0x20
    last_positions = starts + lengths - 1
    punctuated_words = np.flatnonzero(_IS_PUNCTUATION.take(data[last_positions]))
    punctuated_words = punctuated_words[
        _IS_LETTER.take(data[last_positions[punctuated_words] - 1])
    ]
    lengths[punctuated_words] -= 1
    return np.insert(
        starts, punctuated_words + 1, last_positions[punctuated_words]
    ), np.insert(lengths, punctuated_words + 1, 1)
