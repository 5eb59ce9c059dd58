"""Helpers for comparing Spark results with DuckDB SQL and with one another."""

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight.models.learners import FINAL_TREES
from tillsight.sources.shop import TABLE_SCHEMAS

# The default model configuration with fewer trees.
SMALL_FINAL_TREES = FINAL_TREES.with_trees(10)

_DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def write_tables(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all shop tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    with duckdb.connect() as connection:
        for table, columns in TABLE_SCHEMAS.items():
            ddl = ", ".join(
                f"{name} {_DUCKDB_TYPES.get(dtype, dtype)}"
                for name, dtype in columns.items()
            )
            connection.execute(f"CREATE TABLE {table} ({ddl})")
            if values := list(rows_by_table.get(table, ())):
                connection.executemany(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})",
                    values,
                )
            connection.execute(f"COPY {table} TO '{output_dir / table}.parquet'")
    return str(output_dir)


def write_csv_files(data_dir: str, output_dir: Path, tables: Iterable[str]) -> str:
    """Export tables with Python's ``csv`` module, reversing the column order."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
        with open(
            output_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, arrow_table.column_names[::-1])
            writer.writeheader()
            writer.writerows(arrow_table.to_pylist())
    return str(output_dir)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object):
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def executed_plans(spark: SparkSession):
    """Capture the plan operators of every query in the block. The yielded list is filled from the event log on exit."""

    def flush_event_log() -> Path:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))

    def flatten_plan(node: dict) -> list[str]:
        return [
            node["simpleString"],
            *(line for child in node["children"] for line in flatten_plan(child)),
        ]

    operators = []
    start_offset = flush_event_log().stat().st_size
    yield operators
    with flush_event_log().open("rb") as log:
        log.seek(start_offset)
        start_events = (
            json.loads(line) for line in log if b"SQLExecutionStart" in line[:100]
        )
        operators += (
            line
            for event in start_events
            for line in flatten_plan(event["sparkPlanInfo"])
        )


def list_versions(result_dir: str | Path) -> list[str]:
    """List all versions of a stored result, including incomplete ones."""
    return sorted(path.name for path in Path(result_dir).glob("v*"))


def mark_latest_version_incomplete(result_dir: str | Path) -> None:
    """Delete the latest version's completion marker to simulate a write interrupted just before commit."""
    Path(result_dir, list_versions(result_dir)[-1], "_FINISHED.json").unlink()


def index_by_key(df: DataFrame, *key_cols: str) -> Mapping:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the key is unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def reference_average_precision(pdf: pd.DataFrame) -> float:
    """Compute average precision by definition: the mean precision using each purchased pair's score as an inclusive threshold."""
    scores = pdf.score.to_numpy()
    purchased = pdf.purchased.to_numpy()
    return (
        sum(purchased[scores >= score].mean() for score in scores[purchased])
        / purchased.sum()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {dtype.value_type}"
            if pa.types.is_list(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
