"""Spark session configuration, checkpointing and concurrent job execution."""

import operator
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs' query plans rely on and that can be changed at runtime.
_TUNING_DEFAULTS = {
    # Split skewed join partitions even when the join is followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen would produce for wide feature rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Output tables have two or three partitions; one open writer per partition avoids sorting wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # IDs and counts compress so well that sorting or grouping them takes tens of times the input size in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the value ``configure_shuffle_partitions`` set for the key above, to distinguish it from a user override.
_SIZED_PARTITIONS_KEY = "spark.tillsight.sizedPartitions"
_INPUT_BYTES_PER_PARTITION = 3 << 20

# Feature tables are 20% smaller than with Snappy, at the same write speed.
PARQUET_CODEC = "zstd"

# Static settings that must be applied at session creation.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Folds, trials and micro-batches reuse the same plans; the default cache size would evict their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for each column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("tillsight")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply the tuning defaults to a session without overriding user settings."""
    for key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the Parquet input size, unless the user has configured it.

    Adaptive query execution coalesces small partitions, but never splits those of a sort or an aggregation.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(_SIZED_PARTITIONS_KEY, None),
    ):
        return
    target_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
    for key in (_INITIAL_PARTITIONS_KEY, _SIZED_PARTITIONS_KEY):
        if target_partitions > get_shuffle_partitions(spark):
            spark.conf.set(key, str(target_partitions))
        else:
            spark.conf.unset(key)


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Also makes sure that the session can checkpoint. Only a single-machine session may go
    without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a large, wide DataFrame as Parquet to save space and allow column pruning.

    Unlike with ``checkpoint_dataframe``, partitioning is lost and the files remain in the checkpoint directory.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Tree training and small aggregations leave most cores idle between stages; overlapping them
    improves utilisation. Pending actions are cancelled after a failure or an interrupt.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(operator.call, thread_targets))


def once[T](action: Callable[..., T]) -> Callable[..., T]:
    """Memoise ``action`` so that it runs once per set of arguments, even under concurrent calls."""
    locks, cached_action = {}, cache(action)

    def wrapper(*args: Hashable) -> T:
        with locks.setdefault(args, threading.Lock()):
            return cached_action(*args)

    return wrapper
