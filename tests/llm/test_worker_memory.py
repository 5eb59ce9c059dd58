import platform
import re
from pathlib import Path

import numpy as np
import pytest

from tillsight.llm.worker_memory import kept_during_step, task_of


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_cache_is_invalidated_when_step_changes():
    get_cached = kept_during_step(lambda: object())
    results = []
    for step in ("tokenise", "tokenise", "sign", "tokenise"):
        with task_of(step):
            results.append(get_cached())
    assert [result is results[0] for result in results] == [True, True, False, False]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="Other C libraries cannot be asked to shrink the heap",
)
def test_fragmented_heap_memory_is_released_to_os():
    with task_of("fragment"):
        arrays = [np.ones(50_000, np.uint8) for _ in range(2000)]
        peak_mb = resident_megabytes()
        arrays = arrays[49::50]
    assert resident_megabytes() < peak_mb - 70
