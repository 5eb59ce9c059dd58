import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tillsight.llm import arrays
from tillsight.llm.words import tokenize_words, tokenize_with_stems, tokenize_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbÉ\x00\xa0\x1c \t\n\x0b\x0c\r", max_size=60),
    min_size=1,
    max_size=8,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    flat_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(tokenize_whitespace(pa.array(variants)).hashes.tolist())) == 100


def test_tokenize_words_ignores_case_and_punctuation():
    words = tokenize_words(pa.array(["«ÉTÉ»,\xa0“Hot”—day!", "été hot day"]))
    assert np.array_equal(*np.split(words.hashes, 2)) and words.counts.tolist() == [
        3,
        3,
    ]


def test_stems_are_prefixes_of_longer_words():
    _, (stems,) = tokenize_with_stems(
        pa.array(["Turnips turn, up", None, "returning"]), [4]
    )
    expected = tokenize_words(pa.array(["turn", "", "retu"]))
    assert np.array_equal(stems.hashes, expected.hashes) and np.array_equal(
        stems.offsets, expected.offsets
    )


def test_batches_split_by_size_and_align_to_group_boundaries():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["aa", "bb", None, "c" * 9, "d", "e"]}
    )
    blocks = list(arrays.split_batches([batch], block_bytes=4))
    assert [len(block) for block in blocks] == [3, 1, 2]
    assert [
        block["key"].to_pylist()
        for block in arrays.align_batches_to_groups(blocks, "key")
    ] == [[1, 1], [2, 2, 2], [3]]
