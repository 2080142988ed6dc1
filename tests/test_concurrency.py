from threading import Barrier

import pytest

from tallyhouse.concurrency import run_dag, run_concurrently


def test_independent_steps_run_concurrently(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(
        run_concurrently(spark, lambda _: barrier.wait(), "abc").values()
    ) == [0, 1, 2]


def test_failure_blocks_only_downstream_steps(spark):
    completed_steps = []

    def run_step(step: str) -> None:
        if step == "broken":
            raise RuntimeError("stopped")
        completed_steps.append(step)

    dependencies = {
        "last": ["first"],
        "blocked": ["broken"],
        "broken": [],
        "first": ["elsewhere"],
    }
    with pytest.raises(RuntimeError, match="stopped"):
        run_dag(spark, run_step, dependencies)
    assert completed_steps == ["first", "last"]


def test_steps_inherit_isolated_copies_of_caller_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(step: str) -> tuple[str, str]:
        sc.setLocalProperty("step", step)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "nightly")
    assert run_concurrently(spark, run_step, "ab") == {
        "a": ("nightly", "a"),
        "b": ("nightly", "b"),
    }
