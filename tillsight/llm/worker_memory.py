"""Limit a Python worker's memory usage to what the current pipeline step needs.

Spark reuses workers across steps. Without cleanup, a worker would retain every step's caches
and stay at its peak heap size long after that memory was freed.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_caches = []
_last_step = None


def kept_during_step[**P, T](make: Callable[P, T]) -> Callable[P, T]:
    """Cache the latest result of ``make`` across tasks until the worker starts a different step."""
    _caches.append(lru_cache(maxsize=1)(make))
    return _caches[-1]


@contextmanager
def task_of(step: str) -> Iterator[None]:
    """Clear other steps' caches before running a task, and release freed memory to the OS afterwards."""
    global _last_step
    if step != _last_step:
        _last_step = step
        for cache in _caches:
            cache.cache_clear()
    try:
        yield
    finally:
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory from Arrow's pool and from the C heap, which NumPy and the tokenizer use."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
