import random
from pathlib import Path

import corpus_pipeline
from tests.llm.support import create_df, random_text, read_table_rows
from tillsight.llm.cluster import scratch_tables, stored
from tillsight.llm.corpus import SCHEMAS
from tillsight.session import ensure_checkpoint_dir


def test_each_stage_removes_expected_content(spark, medium_dir):
    rng = random.Random(0)
    original = random_text(rng, 300)
    passage = random_text(rng, 60)
    clean_text = random_text(rng, 200)
    prefix = f"{random_text(rng, 80)}:"
    suffix = f"; {random_text(rng, 80)}"
    (benchmark_text,) = read_table_rows(medium_dir, "benchmark", "text")[0]
    texts = {
        # Synthetic toxic text.
        1: "you stupid pathetic idiot, worthless moron, disgusting loser, clown, scum, trash",
        2: original,
        3: original.replace(" ", " new ", 1),
        4: prefix + passage,
        5: passage + suffix,
        6: f"{random_text(rng, 50)} {benchmark_text}",
        7: clean_text,
        8: None,
    }
    rows = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs, dropped_ids = create_df(spark, rows, SCHEMAS["documents"]), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stored(stage(spark, docs, medium_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [{1}, {3}, set(), {6}]
    expected = {2: original, 4: prefix, 5: suffix, 7: clean_text, 8: None}
    assert sorted(docs.collect()) == [
        (doc_id, text, "en", None, text and len(text))
        for doc_id, text in expected.items()
    ]
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, medium_dir).collect()
    } == expected.keys()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cleanup_removes_only_scratch_tables(spark):
    materialized_df = stored(spark.range(3))
    paths_before = set(Path(ensure_checkpoint_dir(spark)).glob("corpus-*"))
    with scratch_tables(spark) as materialize:
        assert materialize(materialized_df).count() == 3
    assert (
        set(Path(ensure_checkpoint_dir(spark)).glob("corpus-*")) == paths_before
        and materialized_df.count() == 3
    )
