"""Tests for running steps concurrently."""

from functools import partial
from threading import Barrier

import pytest

from starmart.session import run_concurrently


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "test")
    results = run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b"))
    assert results == [("test", "a"), ("test", "b")]


def test_exception_is_raised_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
