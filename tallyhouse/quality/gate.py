"""Quality gates that publish a table only if all of its checks pass."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.quality.checks import (
    Between,
    Check,
    NonNegative,
    NotNull,
    Relationship,
    TableProvider,
    Unique,
)
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.timeline import EXTRACTED_AT

_OUTCOME_SCHEMA = {
    "gate": "string",
    "position": "int",
    "status": "string",
    "failures": "bigint",
    "published": "boolean",
}


class GateError(RuntimeError):
    """Raised when a gate check fails, with its 1-based ``position`` and ``failures`` count."""

    def __init__(self, position: int, check: Check, failures: int):
        super().__init__(f"check {position} ({check.name}) found {failures} failures")
        self.position = position
        self.failures = failures


def require_passing(tables: TableProvider, checks: Sequence[Check]) -> None:
    """Run checks in order and raise ``GateError`` on the first failure, skipping the rest."""
    for position, check in enumerate(checks, start=1):
        failures = check.failures(tables)
        if failures:
            raise GateError(position, check, failures)


def publish_if_passing(
    tables: TableProvider, checks: Sequence[Check], model: str, warehouse: Warehouse
) -> None:
    """Overwrite a model's table if all checks pass. Otherwise raise and leave it unchanged."""
    require_passing(tables, checks)
    warehouse.table(model).replace(tables[model])


def build_staging_gates(now: datetime) -> Mapping[str, tuple[str, Sequence[Check]]]:
    """Return a mapping of gate name to its target model and checks."""
    return {
        "offers": (
            "stg_part_suppliers",
            [
                NonNegative("raw_partsupp", "ps_supplycost"),
                Between("raw_partsupp", "loaded_at", max_value=now),
            ],
        ),
        "orders": (
            "stg_orders",
            [
                Between("raw_orders", "o_orderdate", max_value=now.date()),
                Unique("raw_orders", "o_orderkey"),
                NotNull("raw_orders", "o_orderkey"),
                Relationship("raw_orders", "o_custkey", "raw_customer", "c_custkey"),
            ],
        ),
    }


def publish_gated_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Publish staged offers and orders through separate gates and return each check's outcome."""
    star = Star.open(spark, source)
    warehouse = Warehouse(spark, target)
    gates = build_staging_gates(now)

    def run_gate(gate_name: str) -> list[tuple]:
        model, checks = gates[gate_name]
        results = [("pass", 0)] * len(checks)
        try:
            publish_if_passing(star, checks, model, warehouse)
            published = True
        except GateError as error:
            not_run = [("not_run", None)] * (len(checks) - error.position)
            results[error.position - 1 :] = [("fail", error.failures), *not_run]
            published = False
        return [
            (gate_name, pos, *result, published)
            for pos, result in enumerate(results, start=1)
        ]

    outcomes_by_gate = run_concurrently(spark, run_gate, gates)
    return create_literal_df(
        spark,
        [row for rows in outcomes_by_gate.values() for row in rows],
        _OUTCOME_SCHEMA,
    )
