import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    random_text,
    brute_force_components,
    split_words,
    read_table_rows,
)
from tillsight.llm import jobs
from tillsight.llm.arrays import lengths_to_offsets
from tillsight.llm.cluster import stored
from tillsight.llm.components import component_roots
from tillsight.llm.jaccard import similarity_components, remove_near_duplicates
from tillsight.llm.signatures import PartEnum


def brute_force_similarity_components(rows, shingle_size, percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        (doc_id, len(shingles[doc_id]), root, degrees[doc_id])
        for doc_id, root in brute_force_components(shingles, edges).items()
    }


def make_near_duplicate_corpus():
    """Build a corpus with variants above and below the similarity threshold, a shared passage and edge-case texts."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\tTWO", "one two three"]
    for length in (12, 40, 90, 400):
        variants = [random_words(rng, length)]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 35)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = random_words(
                    rng, rng.randrange(2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    passage = random_text(rng, 80)
    texts += [f"{passage} {random_text(rng, rng.randrange(40))}" for _ in range(50)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@given(
    st.integers(1, 3000), st.integers(50, 100), st.floats(0, 1), st.integers(0, 2**32)
)
@settings(deadline=None, max_examples=400)
def test_sets_at_the_threshold_share_a_signature(
    num_shared, percent, left_fraction, seed
):
    num_differences = num_shared * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_differences, np.uint64
    )
    num_left_only = round(left_fraction * num_differences)
    left = elements[: num_shared + num_left_only]
    right = elements[num_left_only:]
    set_ids, signatures = PartEnum(percent).signatures(
        np.concatenate([left, right]), lengths_to_offsets([len(left), len(right)])
    )
    assert set(signatures[set_ids == 0].tolist()) & set(
        signatures[set_ids == 1].tolist()
    )


def test_unrelated_sets_share_no_signature():
    elements = np.random.default_rng(0).integers(0, 2**64, 200 * 500, np.uint64)
    _, signatures = PartEnum(80).signatures(elements, np.arange(201) * 500)
    assert len(set(signatures.tolist())) == len(signatures)


@pytest.mark.parametrize(
    ("size", "percent", "count_links", "max_task_shingles"),
    [(3, 90, True, 1 << 19), (5, 80, True, 600), (3, 80, False, 600)],
    ids=["whole circles", "hubs and tiles", "components alone"],
)
def test_similarity_join_matches_brute_force(
    spark, size, percent, count_links, max_task_shingles
):
    rows = make_near_duplicate_corpus()
    result = similarity_components(
        create_df(spark, rows, clashing=COLLIDING_COLUMNS),
        size,
        percent,
        count_links,
        max_task_shingles,
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_similarity_components(rows, size, percent)
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_deduplication_handles_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    text = random_text(rng, 30_000)
    unrelated_text = random_text(rng, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, unrelated_text),
        (8, None),
        (9, None),
    ]
    docs = create_df(spark, rows, clashing=(*COLLIDING_COLUMNS, "component_id"))
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, 7, 8, 9]
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(create_df(spark, [])).count() == 0


def test_near_duplicate_job_matches_brute_force(spark, small_dir):
    expected = brute_force_similarity_components(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert (
        set(map(tuple, jobs.near_duplicate_components(spark, small_dir).collect()))
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    roots = component_roots(create_df(spark, edges, "a long, b long"), stored).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
