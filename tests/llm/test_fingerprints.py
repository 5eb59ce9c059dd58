import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    brute_force_components,
    unchanged,
)
from tillsight.llm.edits import EditLimit, EditDistanceMatcher, gram_bands
from tillsight.llm.fingerprints import (
    FINGERPRINT_BITS,
    cluster_by_edit_distance,
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tillsight.llm.walks import embedding_for


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_batched_fingerprints_match_individual_fingerprints():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(random_text(rng, rng.randrange(200)) for _ in range(30)),
        "z" * 128,
        "z" * 256,
    ]
    compute_fingerprints = embedding_for(42).fingerprints
    assert compute_fingerprints(pa.array(texts)).to_pylist() == [
        compute_fingerprints(pa.array([text]))[0].as_py() for text in texts
    ]


def test_samples_are_evenly_distributed_for_any_walk_length():
    candidate_steps = embedding_for(42).ladders
    for length in (100, 10_000, 10**9):
        sampled_steps = (
            np.where(candidate_steps < length, candidate_steps, 0).max(axis=-1).ravel()
        )
        assert np.bincount(sampled_steps * 4 // length).min() > 0.18 * len(
            sampled_steps
        )


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 400) for _ in range(30)]
    rows = [
        (edits, text, apply_random_edits(rng, text, edits))
        for text in texts
        for edits in (0, 2, 20, 200)
    ]
    rows += [(9999, text, random_text(rng, 400)) for text in texts]
    similarity = estimate_similarity(
        fingerprint(spark, F.col("one")), fingerprint(spark, F.col("other"))
    )
    pairs_df = create_df(spark, rows, "edits int, one string, other string").select(
        "edits", similarity.alias("alike")
    )
    identical, few_edits, some_edits, many_edits, unrelated = (
        mean for _, mean in sorted(pairs_df.groupBy("edits").avg("alike").collect())
    )
    assert (
        1 == identical > few_edits > 0.9 > some_edits > many_edits > unrelated
        and unrelated < 0.15
    )


def test_fingerprints_distinguish_edge_cases_and_long_text_suffixes(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        prefix + random_text(rng, 3000),
        prefix + random_text(rng, 3000),
        "x",
    ]
    rows = with_fingerprints(
        create_df(
            spark,
            [(None, t) for t in texts],
            clashing=(*COLLIDING_COLUMNS, "fingerprint"),
        )
    ).collect()
    assert all(
        len(row.fingerprint) == FINGERPRINT_BITS // 4 and unchanged(row) for row in rows
    )
    assert rows[0].fingerprint == rows[1].fingerprint == "0" * (FINGERPRINT_BITS // 4)
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})


def test_clusters_only_near_duplicates(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 300) for _ in range(40)]
    rows = [
        *enumerate(originals),
        (300, None),
        (301, ""),
        (302, originals[0]),
        (302, originals[0]),
        (None, "no id"),
    ]
    rows += [
        (100 + i, apply_random_edits(rng, text, 4)) for i, text in enumerate(originals)
    ]
    rows += [(200 + i, text + "0123456789" * 2) for i, text in enumerate(originals)]
    # Transitive matches: each text is within the edit limit of the previous one, but only the first matches the original.
    rows += [
        (400 + step, originals[1][: -6 * step] + "?" * 6 * step) for step in (1, 2, 3)
    ]
    result = cluster_by_edit_distance(
        create_df(spark, rows, clashing=COLLIDING_COLUMNS),
        max_edits=8,
        block_chars=5_000,
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    cluster_ids = dict(result)
    assert sum(cluster_ids[100 + i] == i for i in range(40)) >= 38
    assert all(
        cluster_ids[doc_id] == doc_id for doc_id in [*range(40), *range(200, 240)]
    )
    assert [cluster_ids[doc_id] for doc_id in (301, 302, 401, 402, 403)] == [
        300,
        0,
        1,
        1,
        1,
    ]


def test_edit_limit_scales_with_text_length(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(4)
    originals = [
        *(random_text(rng, num_words) for num_words in (50, 200, 500, 3000) * 5),
        "ab " * 1000,
    ]
    rows = [*enumerate(originals)]
    rows += [
        (100 + i, apply_random_edits(rng, text, len(text) // 25))
        for i, text in enumerate(originals)
    ]
    rows += [
        (200 + i, text + "?" * (len(text) // 19)) for i, text in enumerate(originals)
    ]
    rows += [
        (300 + i, "!" * (len(text) // 19 + 1) + text)
        for i, text in enumerate(originals)
    ]
    cluster_ids = dict(cluster_by_edit_distance(create_df(spark, rows)).collect())
    assert cluster_ids == {
        doc_id: doc_id % 100 if doc_id < 300 else doc_id for doc_id, _ in rows
    }


def test_short_text_clusters_match_brute_force(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(5)
    originals = [random_text(rng, 60)[:num_chars] for num_chars in range(12, 245, 3)]
    edited_texts = [
        apply_random_edits(rng, text, rng.randint(7, 10)) for text in originals
    ]
    docs = create_df(spark, enumerate(["", "x", *originals, *edited_texts]))
    max_edits = F.greatest(
        F.lit(8), F.floor(F.greatest(F.length("text"), F.length("other")) / 20)
    )
    edges_df = docs.crossJoin(docs.toDF("other_id", "other")).filter(
        F.levenshtein("text", "other") <= max_edits
    )
    expected = brute_force_components(
        range(docs.count()), edges_df.select("doc_id", "other_id").collect()
    )
    assert dict(cluster_by_edit_distance(docs, block_chars=1_000).collect()) == expected


def test_matcher_agrees_with_reference_levenshtein_distance():
    rng = random.Random(6)
    texts = [
        "",
        "",
        "a" * 30,
        *("".join(rng.choices("aab😀", k=rng.randrange(30))) for _ in range(60)),
    ]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    distances = np.array([distance(texts[left], texts[right]) for left, right in pairs])
    for max_edits in range(31):
        assert (
            EditDistanceMatcher(pa.array(texts), EditLimit(0, max_edits)).near(*pairs.T)
            == (distances <= max_edits)
        ).all()


def test_search_prunes_diagonals_that_cannot_reach_the_end(monkeypatch):
    diagonal_counts = []
    original_method = EditDistanceMatcher._agreeing

    def count_diagonals(self, left_pos, right_pos, max_lengths):
        diagonal_counts.append(max_lengths.size)
        return original_method(self, left_pos, right_pos, max_lengths)

    monkeypatch.setattr(EditDistanceMatcher, "_agreeing", count_diagonals)
    text = "".join(random.Random(9).choices("abcdefgh", k=2_000))
    matcher = EditDistanceMatcher(
        pa.array([text, text[500:] + text[:500], text[50:] + text[:50]]),
        EditLimit(percent=5, least=8),
    )
    assert not matcher.near(np.array([0]), np.array([1])).any()
    assert 0 < sum(diagonal_counts) < 0.6 * 100**2
    assert matcher.near(np.array([0, 2]), np.array([2, 0])).all()


def test_gram_bands_do_not_depend_on_neighbouring_texts():
    texts = [*EDGE_CASE_TEXTS[1:], random_text(random.Random(7), 100), ""]
    assert gram_bands(pa.array(texts)).tolist() == [
        gram_bands(pa.array([text]))[0].tolist() for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        with_fingerprints(create_df(spark, [])).collect()
        == cluster_by_edit_distance(create_df(spark, [])).collect()
        == []
    )
