"""Tests for running independent Spark jobs concurrently."""

from functools import partial
from threading import Barrier

import pytest

from viewcrest.session import run_concurrently


def test_jobs_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(3, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(
        spark, [partial(count_rows, num_rows) for num_rows in (5, 0, 2)]
    ) == [5, 0, 2]


def test_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "reports")
    try:
        assert run_concurrently(
            spark, [partial(sc.getLocalProperty, pool_property)]
        ) == ["reports"]
    finally:
        sc.setLocalProperty(pool_property, None)


def test_exception_is_raised_after_other_jobs_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(4).count())]
        )
    assert counts == [4]
