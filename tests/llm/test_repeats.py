import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    read_table_rows,
    unchanged,
)
from tests.support import index_by_key
from tillsight.llm import jobs
from tillsight.llm.arrays import flatten_bytes
from tillsight.llm.repeats import remove_repeats, shared_prefixes, deduplicate_passages


def brute_force_remove_repeats(texts, length):
    """Yield the retained bytes and removed spans for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[pos : pos + length]
        for content in contents
        for pos in range(len(content) - length + 1)
    )
    for content in contents:
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if window_counts[content[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\x01" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield retained_bytes, [
            run.span() for run in re.finditer(b"\x01+", removal_mask)
        ]


def make_overlapping_texts(length):
    rng = random.Random(length)
    passages = [random_text(rng, 90) for _ in range(4)]

    def sample_excerpt():
        start = rng.randrange(150)
        return rng.choice(passages)[
            start : start + rng.randint(length // 2, 2 * length)
        ]

    mixed_texts = [
        "".join(
            sample_excerpt() + random_text(rng, rng.randrange(4))
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(60)
    ]
    exact, short, left, right = (
        rng.randbytes(length).hex()[:size]
        for size in (length, length - 1, length, length)
    )
    boundary_cases = [
        f"<{exact}>",
        f"({exact})",
        f"<{short}>",
        f"({short})",
        left + right,
        left,
        right,
    ]
    cross_doc_text = rng.randbytes(length).hex()[:length]
    long_text = random_text(rng, 17_000) + passages[0] * 40 + random_text(rng, 20_000)
    return [
        *mixed_texts,
        *mixed_texts[:5],
        *boundary_cases,
        cross_doc_text[:9],
        cross_doc_text[9:],
        cross_doc_text,
        long_text,
        *EDGE_CASE_TEXTS,
    ]


@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=6), st.integers(8, 70))
@example(["aaaaaaaaa"], 25)
@settings(deadline=None)
def test_refinement_finds_suffixes_with_shared_prefix(texts, depth):
    texts = [*texts, texts[0][3:] + "c"]
    prefixes = [text[pos : pos + depth] for text in texts for pos in range(len(text))]
    expected = [
        len(prefix) == depth and prefixes.count(prefix) > 1 for prefix in prefixes
    ]
    assert np.array_equal(
        shared_prefixes(*flatten_bytes(pa.array(texts)), depth), expected
    )


@pytest.mark.parametrize(("length", "max_task_stretches"), [(200, 4096), (45, 5)])
def test_remove_repeats_matches_brute_force(spark, length, max_task_stretches):
    texts = make_overlapping_texts(length)
    docs = create_df(
        spark, enumerate(texts), clashing=(*COLLIDING_COLUMNS, "kept", "runs")
    )
    result = index_by_key(
        remove_repeats(docs, length, max_task_stretches=max_task_stretches), "doc_id"
    )
    for doc_id, (retained_bytes, spans) in enumerate(
        brute_force_remove_repeats(texts, length)
    ):
        assert [tuple(span) for span in result[doc_id].removed_spans] == spans
        assert result[doc_id].kept == (
            None if texts[doc_id] is None else retained_bytes
        )
        assert unchanged(result[doc_id])


def test_deduplication_preserves_utf8_characters_and_handles_null_and_duplicate_ids(
    spark,
):
    rng = random.Random(1)
    shared_text = random_text(rng, 60)
    duplicate_text = random_text(rng, 60)
    unique_text = random_text(rng, 60)
    rows = [
        (1, f"é{shared_text}ä", 0),
        (1, f"ĩ{shared_text}ö", 0),
        (2, duplicate_text, 0),
        (2, duplicate_text, 0),
        (None, unique_text, 7),
        (None, None, 8),
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, n_chars long", COLLIDING_COLUMNS
    )
    result = deduplicate_passages(docs)
    assert result.dtypes == docs.dtypes
    assert Counter(row[:3] for row in result.collect()) == Counter(
        [(1, "éä", 2), (1, "ĩö", 2), *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).count() == 0


def test_repeat_report_matches_brute_force(spark, small_dir):
    ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    result = index_by_key(jobs.repeat_report(spark, small_dir), "doc_id")
    for doc_id, text, (retained_bytes, spans) in zip(
        ids, texts, brute_force_remove_repeats(texts, 200), strict=True
    ):
        size = len((text or "").encode())
        assert result[doc_id][1:] == (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
