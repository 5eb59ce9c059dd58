"""Tests for session configuration, the checkpoint directory and concurrent actions."""

import time
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import session_setting
from tillsight.session import (
    run_concurrently,
    once,
    ensure_checkpoint_dir,
    tune_session,
)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_tune_session_sets_defaults_and_preserves_user_overrides(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with session_setting(spark, config_key, "false"):
        tune_session(spark)
        assert spark.conf.get(config_key) == "false"
    tune_session(spark)
    assert spark.conf.get(config_key) == "true"


def test_concurrent_actions_share_memoised_results(spark):
    calls = []

    @once
    def slow_square(number):
        calls.append(number)
        time.sleep(0.05)
        return number**2

    assert run_concurrently(
        spark, [partial(slow_square, number) for number in (3, 2, 3, 2)]
    ) == [9, 4, 9, 4]
    assert sorted(calls) == [2, 3]


def test_failure_cancels_pending_actions(spark):
    started = []

    def fail(number):
        started.append(number)
        time.sleep(0.1)
        raise ValueError(number)

    with pytest.raises(ValueError, match="0"):
        run_concurrently(
            spark, [partial(fail, number) for number in range(50)], at_once=1
        )
    assert len(started) < 50
