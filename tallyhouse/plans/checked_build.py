"""Build the warehouse with data quality checks after each step to stop bad data from propagating.

A step is a source, a model or the order snapshot, together with its checks. If a step is not built,
or has an error-severity check that has not passed, all of its downstream steps are skipped.
Warnings never block a step, and neither do failures on independent branches of the DAG.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from hashlib import sha256
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_dag
from tallyhouse.loads.snapshot import SNAPSHOT, snapshot_orders
from tallyhouse.models.star import MODELS, TABLES, Star
from tallyhouse.operators.schemas import SchemaError
from tallyhouse.plans.build import DEFAULT_SCHEMA, INCREMENTAL_MODELS, publish_model
from tallyhouse.plans.outcomes import (
    SKIPPED,
    SUCCESS,
    Outcome,
    OutcomeLog,
    blocks,
    needs_retry,
)
from tallyhouse.quality.checks import ERROR, WARN, Check
from tallyhouse.quality.failures import (
    DEVELOPMENT_TARGET,
    append_history,
    centralize_failures,
    store_failures,
)
from tallyhouse.quality.report import run_checks
from tallyhouse.quality.suites import ALL_CHECKS
from tallyhouse.sources.reader import MissingSourceError, Sources
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.timeline import EXTRACTED_AT

LINEAGE = {
    **dict.fromkeys(RAW_SCHEMAS, ()),
    **{name: model.inputs for name, model in MODELS.items()},
    SNAPSHOT: ("raw_orders",),
}
_STEP_KINDS = {
    **dict.fromkeys(RAW_SCHEMAS, "source"),
    **dict.fromkeys(MODELS, "model"),
    SNAPSHOT: "snapshot",
}
_STEP_EXCEPTIONS = (MissingSourceError, SchemaError, PySparkException, Py4JJavaError)


class CheckedBuild:
    """A resumable run of the checked build, identified by its logical timestamp ``run_at``.

    Outcomes are persisted, so another ``attempt`` at the same run, even from a new process, only
    executes the builds and checks that failed, were skipped or never started. A model with a failed
    check is rebuilt only if its sources have changed since, in which case the rebuild starts from
    the table's pre-run state.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        run_at: datetime,
        checks: Sequence[Check] = ALL_CHECKS,
        full_refresh: bool = False,
        target_name: str = DEVELOPMENT_TARGET,
        schema: str = DEFAULT_SCHEMA,
    ):
        self._star = Star(sources, run_at.date())
        self._warehouse = warehouse
        self._run_at = run_at
        self._checks = checks
        self._full_refresh = full_refresh
        self._target_name = target_name
        self._schema = schema
        self._log = OutcomeLog(warehouse, run_at)
        self._latest = self._log.latest()
        self._attempt = max(
            (outcome.attempt for outcome in self._outcomes()), default=0
        )

    def attempt(self) -> list[Outcome]:
        """Run pending steps, centralize the run's stored failures, and return the new outcomes."""
        self._attempt += 1
        self._star = Star(self._star.sources, self._run_at.date())
        self._star.pin_stored(self._warehouse, filter(self._is_built, TABLES))
        pending_steps = {
            step: self._needs(step) for step in LINEAGE if not self._is_done(step)
        }
        run_dag(self._star.spark, self._run_step, after=pending_steps)

        failures_df = centralize_failures(
            self._checks_run(), self._warehouse, self._run_at
        )
        append_history(failures_df, self._warehouse, self._run_at, self._target_name)
        return [
            outcome for outcome in self._outcomes() if outcome.attempt == self._attempt
        ]

    def _run_step(self, step: str) -> None:
        outcomes = self._latest.get(step, {})
        if not self._is_built(step) or self._was_repaired(step):
            outcomes = self._latest[step] = {step: self._build(step)}
        completed = {
            name for name, outcome in outcomes.items() if not needs_retry([outcome])
        }
        pending_checks = [
            check for check in self._checks_on(step) if check.name not in completed
        ]
        outcomes |= {
            outcome.name: outcome for outcome in self._check(step, pending_checks)
        }
        self._log.add(
            [
                outcome
                for outcome in outcomes.values()
                if outcome.attempt == self._attempt
            ]
        )

    def _build(self, step: str) -> Outcome:
        outcome = Outcome(self._attempt, step, _STEP_KINDS[step], step, SUCCESS)
        blockers = [
            name for name in LINEAGE[step] if blocks(self._latest[name].values())
        ]
        if blockers:
            return replace(
                outcome, status=SKIPPED, detail=f"after {', '.join(blockers)}"
            )
        try:
            outcome = replace(outcome, sources=self._stamp(step))
            if step in MODELS:
                self._publish(step)
            elif step == SNAPSHOT:
                snapshot_orders(self._star["raw_orders"], self._warehouse, self._run_at)
            else:
                self._star.pin(step, self._star.sources[step])
        except _STEP_EXCEPTIONS as error:
            return _mark_failed(outcome, error)
        return outcome

    def _publish(self, model: str) -> None:
        """Publish a model, starting any incremental load from the table's pre-run state.

        Loading on top of an earlier attempt in this run would use a later watermark and miss rows.
        """
        full_refresh = self._full_refresh
        if model in INCREMENTAL_MODELS and not full_refresh:
            table = self._warehouse.table(model)
            pre_run_state = self._log.state_before_the_run(table)
            if pre_run_state:
                table.point_to(pre_run_state)
            full_refresh = not pre_run_state
        self._star.unpin(model)
        publish_model(
            self._star, self._warehouse, model, None, full_refresh, self._schema
        )

    def _check(self, step: str, checks: Sequence[Check]) -> list[Outcome]:
        outcomes = {
            check: Outcome(
                self._attempt, step, "check", check.name, SKIPPED, check.severity
            )
            for check in checks
        }
        runnable = [check for check in checks if all(map(self._is_built, check.reads))]
        try:
            store_failures(self._star, runnable, self._warehouse)
            for check, (failure_count, status) in run_checks(
                self._star, runnable
            ).items():
                outcomes[check] = replace(
                    outcomes[check], status=status, failures=failure_count
                )
        except _STEP_EXCEPTIONS as error:
            outcomes |= {
                check: _mark_failed(outcomes[check], error) for check in runnable
            }
        return list(outcomes.values())

    def _checks_on(self, step: str) -> list[Check]:
        return [check for check in self._checks if check.table == step]

    def _needs(self, step: str) -> set[str]:
        """Return a step's dependencies: its inputs and any other tables its checks read."""
        check_inputs = {
            table for check in self._checks_on(step) for table in check.reads
        }
        return {*LINEAGE[step], *check_inputs} - {step}

    def _is_built(self, step: str) -> bool:
        return step in self._latest and self._latest[step][step].status == SUCCESS

    def _is_done(self, step: str) -> bool:
        return step in self._latest and not needs_retry(self._latest[step].values())

    def _was_repaired(self, step: str) -> bool:
        """Return whether the step has a blocking check and a source changed since it was built."""
        outcomes = self._latest[step]
        try:
            return blocks(outcomes.values()) and outcomes[step].sources != self._stamp(
                step
            )
        except _STEP_EXCEPTIONS:
            return True

    def _stamp(self, step: str) -> str:
        fingerprints = (
            self._star.sources.stamp(name)
            for name in sorted(_get_upstream_sources(step))
        )
        return sha256("".join(fingerprints).encode()).hexdigest()

    def _outcomes(self) -> list[Outcome]:
        return list(
            chain.from_iterable(self._latest.get(step, {}).values() for step in LINEAGE)
        )

    def _checks_run(self) -> list[Check]:
        """Return the checks that have produced a failure count so far in this run."""
        evaluated = {
            outcome.name for outcome in self._outcomes() if outcome.failures is not None
        }
        return [check for check in self._checks if check.name in evaluated]


def _get_upstream_sources(step: str) -> set[str]:
    return (
        {step}
        if step in RAW_SCHEMAS
        else set().union(*map(_get_upstream_sources, LINEAGE[step]))
    )


def _mark_failed(outcome: Outcome, error: Exception) -> Outcome:
    return replace(outcome, status=ERROR, detail=str(error).strip().partition("\n")[0])


def downgrade_to_warnings(
    checks: Sequence[Check], names: Collection[str]
) -> list[Check]:
    """Return all checks, with the named ones downgraded to non-blocking warnings."""
    return [
        replace(check, severity=WARN) if check.name in names else check
        for check in checks
    ]


def run_checked_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_at: datetime = EXTRACTED_AT,
    tolerated: Collection[str] = (),
) -> DataFrame:
    """Run one attempt of a checked build and return the outcomes of all attempts for that run.

    Checks named in ``tolerated`` only warn. To retry, pass the same ``target`` and ``run_at``.
    """
    warehouse = Warehouse(spark, target)
    checks = downgrade_to_warnings(ALL_CHECKS, tolerated)
    CheckedBuild(Sources(spark, source), warehouse, run_at, checks).attempt()
    return OutcomeLog(warehouse, run_at).read()
