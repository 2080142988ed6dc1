"""Submit independent Spark jobs concurrently, so that small ones don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = TypeVar("Step")
Result = TypeVar("Result")


def run_dag(
    spark: SparkSession,
    action: Callable[[Step], Result],
    after: Mapping[Step, Iterable[Step]],
) -> dict[Step, Result]:
    """Call ``action`` for each step once its dependencies have completed.

    ``after`` maps each step to its dependencies. Dependencies that are not keys are treated as
    complete. If a step fails, its downstream steps are skipped and its exception is re-raised
    once the remaining steps have finished.
    """
    futures: dict[Step, Future] = {}

    def run_step(step: Step) -> Result:
        for dependency in after[step]:
            if dependency in after:
                futures[dependency].result()
        return action(step)

    with ThreadPoolExecutor(max_workers=len(after) or 1) as pool:
        for step in TopologicalSorter(after).static_order():
            if step in after:
                # Wrap per step so that each gets its own copy of Spark's local properties.
                futures[step] = pool.submit(
                    inheritable_thread_target(spark)(run_step), step
                )
    return {step: futures[step].result() for step in after}


def run_concurrently(
    spark: SparkSession, action: Callable[[Step], Result], steps: Iterable[Step]
) -> dict[Step, Result]:
    """Call ``action`` for all steps concurrently."""
    return run_dag(spark, action, dict.fromkeys(steps, ()))


def run_all(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Call all actions concurrently."""
    run_concurrently(spark, lambda action: action(), actions)
