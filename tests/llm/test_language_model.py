import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    split_words,
    read_table_rows,
    unchanged,
)
from tests.support import index_by_key
from tillsight.llm import jobs, maxent
from tillsight.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)

SMALL_CONFIG = TrainingConfig(
    row_bits=14, lexicon_size=50, phases=2, tokens_per_task=20_000
)


def tokens(text):
    return [*split_words(text), None]


def unigram_scores(counts, text):
    """Return the token count, in-vocabulary token count and log10 probability with add-one smoothing."""
    text_tokens = tokens(text)
    total = counts.total() + len(counts) + 1
    return (
        len(text_tokens),
        sum(token in counts for token in text_tokens),
        sum(math.log10((counts[t] + 1) / total) for t in text_tokens),
    )


def make_patterned_text(rng):
    """Generate text where each ``a`` word determines the next word and each ``b`` word the one two positions later."""
    groups = (
        f"a{n} b{n} any{rng.randrange(400)} c{n}" for n in rng.choices(range(12), k=25)
    )
    return " ".join(groups)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [*(make_patterned_text(rng) for _ in range(800)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(
        create_df(spark, enumerate(corpus), clashing=COLLIDING_COLUMNS).repartition(3),
        SMALL_CONFIG,
    )


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
@pytest.mark.parametrize("size", [0, 20, 600, 5000])
def test_next_token_probabilities_sum_to_one(size, levels):
    rng = np.random.default_rng(size)
    counts = np.sort(rng.integers(1, 500, size))[::-1]
    lexicon = maxent.Lexicon(np.arange(size), counts, int(counts.sum()), size, levels)
    sequences = np.array(
        [[-1, min(3, size - 1), next_token] for next_token in [*range(size), -1]]
    )
    choices = maxent.Choices.of(
        sequences.ravel(), np.arange(len(sequences) + 1) * 3, lexicon, 10
    )
    gains = maxent.log10_gains(
        choices, rng.normal(size=(1024, maxent.WIDTH)).astype("f4"), lexicon
    )
    assert (
        10 ** gains[2::3] * np.append(counts + 1, 1)
    ).sum() / lexicon.smoothed_total == pytest.approx(1, abs=1e-4)


def test_counts_are_exact_for_out_of_lexicon_tokens_and_edge_cases(
    spark, corpus, model
):
    texts = [
        *corpus[:5],
        corpus[0],
        *EDGE_CASE_TEXTS,
        "never SEEN a1 ANY7",
        " ".join(corpus[:800]),
    ]
    counts = Counter(token for text in corpus for token in tokens(text))
    rows = score_texts(
        create_df(
            spark,
            [(None, text) for text in texts],
            clashing=(*COLLIDING_COLUMNS, "score"),
        ),
        model,
    ).collect()
    expected = sorted(unigram_scores(counts, text) for text in texts)
    assert np.allclose(
        sorted((row.n_tokens, row.n_known, row.base_score) for row in rows),
        expected,
        rtol=1e-12,
    )
    assert all(unchanged(row) and -math.inf < row.score < 0 for row in rows)


def test_learns_bigram_and_skip_gram_patterns(spark, model):
    texts = ["a1 b1 any5 c1", "a1 b1 any5 c2", "a2 b1 any5 c1"]
    correct, broken_skip_gram, broken_bigram = sorted(
        score_texts(create_df(spark, enumerate(texts)), model).collect()
    )
    assert (
        correct.score > broken_skip_gram.score + 1
        and correct.score > broken_bigram.score + 1
    )


def test_context_predicts_low_ranked_words(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"key{n} value{n}" for n in rng.sample(range(600), 600))
        for _ in range(40)
    ]
    model = train_language_model(
        create_df(spark, enumerate(texts)), TrainingConfig(phases=1)
    )
    eval_rows = [
        (2 * n + mismatch, f"key{n} value{(n + 300 * mismatch) % 600}")
        for n in range(600)
        for mismatch in (0, 1)
    ]
    scores = np.array(
        [
            row.score
            for row in sorted(score_texts(create_df(spark, eval_rows), model).collect())
        ]
    )
    assert np.mean(scores[::2] > scores[1::2] + 0.5) > 0.95


def test_rare_word_order_affects_score(spark):
    rng = random.Random(2)
    pair_ids = rng.sample(list(range(40_000)) * 6, 240_000)
    texts = [
        " ".join(f"key{n} value{n}" for n in pair_ids[start::200])
        for start in range(200)
    ]
    model = train_language_model(
        create_df(spark, enumerate(texts)), TrainingConfig(phases=1)
    )
    assert model.lexicon.distinct > len(model.lexicon.tokens)
    eval_texts = [
        f"key{n} value{n + swap} key{n + 1} value{n + 1 - swap}"
        for n in range(0, 2000, 2)
        for swap in (0, 1)
    ]
    scores = np.array(
        [
            row.score
            for row in sorted(
                score_texts(create_df(spark, enumerate(eval_texts)), model).collect()
            )
        ]
    )
    assert np.mean(scores[::2] > scores[1::2] + 0.5) > 0.95


def test_empty_tables(spark):
    empty_model = train_language_model(create_df(spark, []), SMALL_CONFIG)
    assert score_texts(create_df(spark, [(1, "a b")]), empty_model).first()[
        1:
    ] == pytest.approx((3, 0, 0, 0), abs=1e-6)
    assert score_texts(create_df(spark, []), empty_model).count() == 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    result = index_by_key(jobs.language_model_scores(spark, medium_dir), "doc_id")
    assert {doc_id for doc_id in texts if result[doc_id].held_out} == held_out_ids
    assert {row.train_tokens for row in result.values()} == {counts.total()}
    for doc_id in held_out_ids:
        row = result[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            unigram_scores(counts, texts[doc_id])
        )
    assert sum(
        result[doc_id].score > result[doc_id].base_score for doc_id in held_out_ids
    ) > 0.85 * len(held_out_ids)
