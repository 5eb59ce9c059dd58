import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    read_table_rows,
    unchanged,
)
from tests.support import index_by_key
from tillsight.llm import jobs
from tillsight.llm.toxicity import (
    Example,
    FtrlConfig,
    fit_toxicity,
    fit_ftrl_proximal,
    score_toxicity,
    filter_toxic_docs,
)

LABELS = "doc_id long, toxic int"
VOCABULARY = [*random_words(random.Random(0), 400), "blue", "goose", "you", "turnip"]


def make_synthetic_text(rng, toxic, length=40):
    """Generate random text, appending a made-up insult (a unigram, bigram or skip-gram) if ``toxic``."""
    words = rng.choices(VOCABULARY[:-4], k=length)
    words[2], words[8], words[14], words[20] = rng.sample(VOCABULARY[-4:], 4)
    insult = rng.choice(
        ["Snarfle!", "blue goose", f"you {rng.choice(VOCABULARY)} turnip"]
    )
    return " ".join([*words, insult] if toxic else words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)]
    rows = [(doc_id, make_synthetic_text(rng, toxic)) for doc_id, toxic in labels]
    docs = create_df(
        spark,
        [*rows, rows[0], (None, "no id"), (-1, None)],
        clashing=(*COLLIDING_COLUMNS, "toxic"),
    )
    return docs, create_df(
        spark, [*labels, labels[0], (None, 1), (5, None), (-1, 0), (9999, 1)], LABELS
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_ftrl_updates_match_scalar_reference():
    rng = random.Random(0)
    config = FtrlConfig(alpha=0.3, beta=1.0, l1=0.4, l2=0.1, epochs=2)
    examples = [
        {i: rng.randint(1, 3) for i in rng.sample(range(8), 3)} for _ in range(50)
    ]
    scales = np.linspace(1, 0.2, 8)
    labels = [int(0 in example) for example in examples]
    z = [0.0] * 8
    n = [0.0] * 8
    shuffle_rng = np.random.default_rng(config.seed)

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.1)
        )

    for example_idx in [*shuffle_rng.permutation(50), *shuffle_rng.permutation(50)]:
        values = {i: count * scales[i] for i, count in examples[example_idx].items()}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in values.items())
                )
            )
            - labels[example_idx]
        )
        for i, value in values.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
    fitted_weights = fit_ftrl_proximal(
        [Example(*np.array(list(example.items())).T) for example in examples],
        labels,
        scales,
        config,
    )
    assert fitted_weights == pytest.approx([compute_weight(i) for i in range(8)])


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    rng = random.Random(2)
    toxic = np.arange(300) % 2 == 0
    scores = model.probabilities(
        pa.array([make_synthetic_text(rng, is_toxic) for is_toxic in toxic])
    ).to_numpy()
    assert np.array_equal(scores >= 0.5, toxic) and len(model.weights) < 100


def test_term_frequency_is_capped_and_inflections_share_features(model):
    texts = [
        "",
        "snarfling",
        "snarfle",
        "snarfle " * 2,
        "snarfle " * 3,
        "snarfle " * 50,
    ]
    empty, inflected, once, twice, three_times, many_times = model.probabilities(
        pa.array(texts)
    ).to_pylist()
    assert empty < inflected <= once < twice <= three_times == many_times


def test_scores_long_texts_in_full_and_handles_edge_cases(spark, model):
    clean_text = f"{make_synthetic_text(random.Random(3), False)} {' '.join(map(str, range(150_000)))}"
    rows = [
        (0, f"{clean_text} snarfle"),
        (1, clean_text),
        (1, clean_text),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = create_df(spark, rows, clashing=(*COLLIDING_COLUMNS, "score"))
    scored = score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored] == [1] + [0] * (len(rows) - 1)
    assert all(0 <= row.score <= 1 and unchanged(row) for row in scored)
    assert filter_toxic_docs(docs, model).collect() == docs.collect()[1:]


def test_fit_is_independent_of_partitioning(training, model):
    refitted = fit_toxicity(*(df.repartition(5) for df in training))
    assert np.array_equal(refitted.features, model.features) and np.array_equal(
        refitted.weights, model.weights
    )


def test_untrained_model_rejects_no_documents(spark):
    docs = create_df(spark, [(1, "text")])
    untrained_model = fit_toxicity(create_df(spark, []), create_df(spark, [], LABELS))
    assert (
        score_toxicity(docs, untrained_model).first().score == 0.5
        and filter_toxic_docs(docs, untrained_model).count() == 1
    )
    assert score_toxicity(create_df(spark, []), untrained_model).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    result = index_by_key(jobs.toxicity_scores(spark, large_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    labels = read_table_rows(large_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (toxic, result[doc_id].predicted)
            for doc_id, toxic in labels
            if result[doc_id].held_out
        ]
    ).T
    true_positives = (y_true & y_pred).sum()
    assert (
        true_positives / y_true.sum() >= 0.9 and true_positives / y_pred.sum() >= 0.95
    )
