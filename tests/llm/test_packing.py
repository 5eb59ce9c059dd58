import random
import zlib
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    read_table_rows,
)
from tillsight.llm import jobs
from tillsight.llm.packing import assemble_sequences, cut_into_pieces, tokenizer_file
from tillsight.llm.tokens import WordCache

FRAGMENTS = [
    *"aAJIsSé1.,!'<Σ日 \n\x0b\x1c\x85\xa0̇̌́",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


@cache
def tokenizer(name=jobs.TOKENIZER):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def tiny_cache():
    return WordCache(tokenizer(), slot_bits=5, pool_ids=64)


def encode_text(text, name=jobs.TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=400)
def test_word_cache_ids_match_tokenizer(texts):
    token_ids, offsets = tiny_cache().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_text(text) for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (None, "No id."), (3, "x"), (3, "same id")]
    chunks_df = cut_into_pieces(
        create_df(spark, rows, clashing=COLLIDING_COLUMNS).repartition(5),
        tokenizer_file(name),
        1,
        64,
    )
    sequences = sorted(assemble_sequences(chunks_df, 64, pad_id=-1).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(len(row.input_ids) == 64 for row in sequences) and all(
        -1 not in row.input_ids for row in sequences[:-1]
    )

    recovered = []
    for sequence in sequences:
        for chunk in sequence.boundaries:
            if chunk.start == 0:
                recovered.append((chunk.doc_id, []))
            assert (chunk.doc_id, chunk.start) == (
                recovered[-1][0],
                len(recovered[-1][1]),
            )
            recovered[-1][1].extend(
                sequence.input_ids[chunk.offset : chunk.offset + chunk.length]
            )
    expected = [(doc_id, [*encode_text(text, name), 1]) for doc_id, text in rows]
    assert sorted(recovered, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(jobs.split_documents(create_df(spark, []))).count() == 0


def test_manifest_covers_every_token_exactly_once(spark, small_dir):
    expected = {
        doc_id: [*encode_text(text), 1]
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    chunks = sorted(
        jobs.packing_manifest(spark, small_dir).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    global_offset = 0
    for doc_id, doc_chunks in groupby(chunks, lambda row: row.doc_id):
        token_ids = np.array(expected.pop(doc_id), "<u4")
        start = 0
        for chunk in doc_chunks:
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert (chunk.sequence_id, chunk.offset) == divmod(
                global_offset, 2048
            ) and chunk.offset + chunk.length <= 2048
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[start : start + chunk.length]
            )
            start = start + chunk.length
            global_offset = global_offset + chunk.length
        assert start == len(token_ids)
    assert not expected
