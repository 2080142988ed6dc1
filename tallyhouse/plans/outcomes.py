"""Track and persist the outcome of each step in a checked build."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.quality.checks import ERROR
from tallyhouse.storage.files import Folder
from tallyhouse.storage.table import State, Table
from tallyhouse.storage.warehouse import Warehouse

SUCCESS, SKIPPED = "success", "skipped"


@dataclass(frozen=True)
class Outcome:
    """The result of building a step, or of running the check ``name`` on it, in one run attempt.

    ``sources`` is a fingerprint of the source state that the step was built from.
    """

    attempt: int
    step: str
    kind: str
    name: str
    status: str
    severity: str = ERROR
    failures: int | None = None
    detail: str | None = None
    sources: str | None = None


_OUTCOME_SCHEMA = (
    "attempt int, step string, kind string, name string, status string, severity string, "
    "failures bigint, detail string"
)


def needs_retry(outcomes: Iterable[Outcome]) -> bool:
    """Return whether any outcome has an error or skipped status and should be retried."""
    return any(outcome.status in (ERROR, SKIPPED) for outcome in outcomes)


def blocks(outcomes: Iterable[Outcome]) -> bool:
    """Return whether any outcome blocks downstream steps. Warning-severity checks never do."""
    return needs_retry(outcome for outcome in outcomes if outcome.severity == ERROR)


class OutcomeLog:
    """A log of one run's outcomes, persisted after each step so they survive an interrupted run."""

    def __init__(self, warehouse: Warehouse, run_at: datetime):
        self._spark = warehouse.spark
        run_id = run_at.strftime("%Y%m%dT%H%M%S")
        self._folder = Folder(
            self._spark, f"{warehouse.location}/build_outcomes/{run_id}"
        )

    def add(self, outcomes: Sequence[Outcome]) -> None:
        """Persist the new outcomes for a single step and attempt."""
        if outcomes:
            lines = "\n".join(json.dumps(asdict(outcome)) for outcome in outcomes)
            self._folder.create_text(
                f"{outcomes[0].attempt:04d}-{outcomes[0].step}.json", lines
            )

    def latest(self) -> dict[str, dict[str, Outcome]]:
        """Return the latest outcomes by step and name, starting from each step's last build."""
        by_step: dict[str, dict[str, Outcome]] = {}
        for filename in self._folder.names("*.json"):
            for line in self._folder.read_text(filename).splitlines():
                outcome = Outcome(**json.loads(line))
                previous_outcomes = (
                    {} if outcome.name == outcome.step else by_step[outcome.step]
                )
                by_step[outcome.step] = previous_outcomes | {outcome.name: outcome}
        return by_step

    def state_before_the_run(self, table: Table) -> State | None:
        """Return the table's state as of the run's first call, or None if it did not exist then."""
        filename = f"{table.name}.before"
        if not self._folder.exists(filename):
            self._folder.create_text(
                filename, json.dumps(table.exists() and asdict(table.state()))
            )
        fields = json.loads(self._folder.read_text(filename))
        return State(**fields) if fields else None

    def read(self) -> DataFrame:
        """Read the outcomes of all attempts as a DataFrame."""
        return self._spark.read.json(
            self._folder.location, _OUTCOME_SCHEMA, pathGlobFilter="*.json"
        )
