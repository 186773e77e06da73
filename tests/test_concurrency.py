"""Tests for running Spark actions concurrently."""

import pytest

from subtide.concurrency import map_concurrently, run_concurrently


def test_preserves_result_order_and_inherits_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        results = map_concurrently(
            spark,
            lambda item: (item, sc.getLocalProperty("spark.scheduler.pool")),
            range(9),
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(item, "nightly") for item in range(9)]


def test_waits_for_running_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
