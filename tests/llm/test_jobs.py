"""End-to-end tests of the corpus jobs: parity with the reference SQL and recovery from executor loss."""

import random

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_df, random_text
from tests.support import assert_same_rows
from tillsight.llm import jobs, jobs_sql
from tillsight.llm.corpus import SCHEMAS, read_table

# Synthetic URLs.
URLS = (
    None,
    "",
    "a.net/x",
    "http://NET/",
    "x://a.example.net/en/?q",
    "x://badexample.com/de/",
    "x://a.org#/fr/",
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    original = random_text(rng, 200)
    item = random_text(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A\tB",
        original,
        original,
        f"{original} more",
        f"{random_text(rng, 20)} {item}",
    ]
    documents = [*enumerate(texts), (None, original), (3, "x"), (4, None)]
    tables = {
        "documents": [(doc_id, text, None, None, None) for doc_id, text in documents],
        "labels": [(doc_id, None, doc_id % 2) for doc_id in range(len(texts))],
        "benchmark": [(1, item), (None, None)],
        "pages": [(page_id, url, None) for page_id in (None, 1, 1) for url in URLS],
        # Synthetic conversation turns.
        "conversations": [
            (turn % 2, turn, "assistant", text) for turn, text in enumerate(texts)
        ],
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.sc().env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        java_context.sc().env().blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.url_verdicts, "pages", jobs_sql.URL_VERDICTS),
        (
            jobs.near_duplicate_components,
            "documents",
            jobs_sql.NEAR_DUPLICATE_COMPONENTS,
        ),
    ],
    ids=["urls", "near_duplicates"],
)
def test_job_matches_sql(spark, request, job, table, sql, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register(table, read_table(spark, data_dir, table).toArrow())
        assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "job",
    [
        jobs.formatted_conversations,
        jobs.shard_manifest,
        jobs.packed_sequences,
        jobs.contamination_report,
        jobs.toxicity_scores,
        jobs.edit_distance_classes,
        jobs.url_verdicts,
        jobs.repeat_report,
        jobs.near_duplicate_components,
        jobs.language_model_scores,
    ],
)
def test_result_survives_executor_loss_and_scratch_table_cleanup(spark, odd_dir, job):
    result = job(spark, odd_dir)
    rows_before = sorted(map(repr, result.collect()))
    simulate_executor_loss(spark)
    assert rows_before and sorted(map(repr, result.collect())) == rows_before
