import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import COLLIDING_COLUMNS, create_df, read_table_rows, unchanged
from tests.support import index_by_key
from tillsight.llm import jobs
from tillsight.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, source string"
SIZES = {
    "hot": 1500,
    "mid": 403,
    None: 97,
    "small": 20,
    **{f"single {i}": 1 for i in range(60)},
}
ROWS = [*enumerate(Counter(SIZES).elements()), (None, "mid"), (None, "mid"), (7, "hot")]


def assert_balanced_and_contiguous(rows, shard_count):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in range(shard_count)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert {shard_sizes[shard] for shard in range(shard_count)} <= {
        len(rows) // shard_count,
        len(rows) // shard_count + 1,
    }


def test_shards_are_stratified_by_source(spark):
    rows = assign_shards(
        create_df(spark, ROWS, SCHEMA, (*COLLIDING_COLUMNS, "slot")), 7
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(ROWS) and all(
        map(unchanged, rows)
    )
    assert_balanced_and_contiguous(rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    shard_sizes = Counter(row.shard for row in rows)
    for source, size in Counter(source for _, source in ROWS).items():
        for shard in range(7):
            expected_count = size * shard_sizes[shard] / len(rows)
            assert (
                abs(shard_source_counts[shard, source] - expected_count)
                <= 1 + 0.03 * expected_count
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, ROWS, SCHEMA)
    baseline = Counter(assign_shards(docs).collect())
    assert Counter(assign_shards(docs.repartition(5)).collect()) == baseline
    assert (Counter(assign_shards(docs, seed=1).collect()) & baseline).total() < 30


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(create_df(spark, ROWS[:count], SCHEMA)).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 16)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_df(spark, ROWS[:300], SCHEMA), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        paths = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(100))


def test_manifest_describes_every_document(spark, small_dir):
    result = index_by_key(jobs.shard_manifest(spark, small_dir), "doc_id")
    contents = {
        doc_id: (text or "").encode()
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: (len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in result.items()} == expected
    assert_balanced_and_contiguous(result.values(), 16)
