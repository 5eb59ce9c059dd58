"""Executor memory management for concurrent model fits.

MLlib caches its training rows as Java objects and scans them for every level of every tree. Rows evicted
to disk by other fits are deserialised again on each scan, which costs far more than waiting for memory.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

_memory_released = threading.Condition()
_reserved_bytes: list[int] = []
_ref_count_lock = threading.Lock()
_ref_counts: Counter[int] = Counter()


def cached_bytes(estimator: Estimator, row_count: int, feature_count: int) -> int:
    """Estimate a fit's cache size in bytes: each row holds a bin per feature, plus residuals or per-tree state."""
    concurrent_trees = (
        estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 1
    )
    return row_count * (200 + 4 * feature_count + 16 * concurrent_trees)


def cache_capacity(spark: SparkSession) -> int:
    """Return the bytes of cluster storage memory that are protected from eviction by sorts and joins."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_fraction = float(spark.conf.get("spark.memory.storageFraction", "0.5"))
    return int(
        storage_fraction
        * sum(executor.totalOnHeapStorageMemory() for executor in executors)
    )


@contextmanager
def room_in_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they are available. A fit larger than the cache runs alone."""
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reserved_bytes
            or sum(_reserved_bytes) + size <= cache_capacity(spark)
        )
        _reserved_bytes.append(size)
    try:
        yield
    finally:
        with _memory_released:
            _reserved_bytes.remove(size)
            _memory_released.notify_all()


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[None]:
    """Lazily persist ``rows`` to disk, and unpersist when the last context using the same DataFrame exits."""
    with _ref_count_lock:
        if not _ref_counts[id(rows)]:
            rows.persist(StorageLevel.DISK_ONLY)
        _ref_counts[id(rows)] += 1
    try:
        yield
    finally:
        with _ref_count_lock:
            _ref_counts[id(rows)] -= 1
            if not _ref_counts[id(rows)]:
                del _ref_counts[id(rows)]
                rows.unpersist()
