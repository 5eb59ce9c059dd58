"""What corpus jobs need from the cluster: this package on every executor, and tables that outlive executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.worker_memory import task_of
from tillsight.session import ensure_checkpoint_dir, unless_set
from tillsight.sources import files

type Store = Callable[[DataFrame], DataFrame]

# A batch is held several times over outside the heap, by the executor and by its Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

_STEP_SETTINGS = {
    # Once a step's result is stored, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split a hot join key even when an aggregate on that key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def prepare_workers(spark: SparkSession) -> None:
    """Get the session ready for Python steps over long texts. Sets the size of Arrow batches unless the user has."""
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it is installed only beside the session."""
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    path = f"{ensure_checkpoint_dir(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes_atomic(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    rows: DataFrame,
    step: Callable[..., Iterator[Sequence]],
    schema: str | StructType,
    *arguments: object,
) -> DataFrame:
    """Run ``step(batches, *arguments)`` on every partition. It yields lists of columns in the order of ``schema``."""
    prepare_workers(rows.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_of(step.__name__):
            for columns in step(batches, *arguments):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, struct)


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder and read them from there. The table stays."""
    return _write_and_reload(rows, _new_temp_path(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Gives a function like ``stored`` whose tables lie in one new folder, which is removed when the block ends."""
    folder = _new_temp_path(spark)
    try:
        yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        system, location = files.get_fs_and_path(spark, folder)
        system.delete(location, True)


def _new_temp_path(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with unless_set(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
