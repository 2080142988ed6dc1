"""Store failing rows in per-check tables, a central table and a history table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_json

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import literal
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import anti_join
from tallyhouse.quality.checks import (
    Check,
    NonNegative,
    NotNull,
    Relationship,
    TableProvider,
    Unique,
)
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.timeline import EXTRACTED_AT, LAST_LOAD, get_load_time

FAILURE_SCHEMA = "check_failures"
CENTRAL_TABLE = "test_failure_central"
HISTORY_TABLE = "test_failure_history"
# Runs against the development target are not recorded in the failure history.
DEVELOPMENT_TARGET = "default"
PRODUCTION_TARGET = "production"

_FAILURE_COLUMNS = {
    "test_name": "string",
    "model_name": "string",
    "test_failures_json": "string",
}


def _with_stored_failures(check: Check, label: str, *fields: str) -> Check:
    return replace(check, label=label, store_failures=True, stored_fields=fields)


_ORDER_FIELDS = ("o_orderkey", "o_custkey", "o_totalprice")
_NEGATIVE_TOTALS_CHECK = NonNegative("raw_orders", "o_totalprice")
_ORPHANED_LINES_CHECK = _with_stored_failures(
    Relationship("raw_lineitem", "l_orderkey", "raw_orders", "o_orderkey"),
    "line_order_exists",
    "l_orderkey",
    "l_linenumber",
)

# Checks for defects reported to the source owners, followed by those tracked over time.
SOURCE_DEFECT_CHECKS = (
    _with_stored_failures(
        Unique("raw_orders", "o_orderkey"),
        "order_key_unique",
        "o_orderkey",
        "n_records",
    ),
    _with_stored_failures(
        NotNull("raw_orders", "o_orderkey"), "order_key_not_null", *_ORDER_FIELDS
    ),
    _with_stored_failures(
        _NEGATIVE_TOTALS_CHECK, "total_price_non_negative", *_ORDER_FIELDS
    ),
    _ORPHANED_LINES_CHECK,
    _with_stored_failures(
        NonNegative("raw_supplier", "s_acctbal"),
        "supplier_balance_non_negative",
        "s_suppkey",
        "s_acctbal",
    ),
)
TRACKED_DEFECT_CHECKS = (
    _with_stored_failures(
        _NEGATIVE_TOTALS_CHECK, "total_price_non_negative", "o_orderkey", "o_totalprice"
    ),
    _ORPHANED_LINES_CHECK,
)


def get_failure_table(warehouse: Warehouse, check: Check) -> Table:
    """Return the table that holds a check's most recently stored failing rows."""
    return warehouse.table(f"{FAILURE_SCHEMA}.{check.name}")


def store_failures(
    tables: TableProvider, checks: Sequence[Check], warehouse: Warehouse
) -> None:
    """Overwrite the failure table of each check with ``store_failures``, even if no rows fail."""

    def write_violations(check: Check) -> None:
        violations_df = check.violations(tables).selectExpr(*check.stored_fields)
        get_failure_table(warehouse, check).replace(violations_df)

    run_concurrently(
        warehouse.spark,
        write_violations,
        (check for check in checks if check.store_failures),
    )


def centralize_failures(
    executed_checks: Sequence[Check], warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Overwrite the central table with the run's stored failing rows, serialized as JSON.

    Stale failures from skipped checks are excluded, as are checks that do not store failures.
    """

    def read_labeled_failures(check: Check) -> DataFrame:
        df = get_failure_table(warehouse, check).read()
        return df.select(lit(check.name), lit(check.table), _row_to_json(df)).toDF(
            *_FAILURE_COLUMNS
        )

    failure_dfs = [
        read_labeled_failures(check)
        for check in executed_checks
        if check.store_failures
    ]
    combined_df = union_all(
        failure_dfs or [create_literal_df(warehouse.spark, [], _FAILURE_COLUMNS)]
    )
    return warehouse.replace(
        CENTRAL_TABLE, combined_df.withColumn("_timestamp", _stamp(run_at))
    )


def _stamp(run_at: datetime) -> Column:
    return literal(run_at.replace(microsecond=0))


def _row_to_json(df: DataFrame) -> Column:
    """Serialize rows to JSON, keeping nulls. Decimals become strings to prevent float parsing."""
    fields = ", ".join(
        f"string({name}) AS {name}" if dtype.startswith("decimal") else name
        for name, dtype in df.dtypes
    )
    return to_json(expr(f"struct({fields})"), {"ignoreNullFields": "false"})


def append_history(
    failures_df: DataFrame, warehouse: Warehouse, run_at: datetime, target_name: str
) -> None:
    """Append a run's centralized failures to the history table, except in the development target.

    Checks already recorded for ``run_at`` are skipped, which makes retries idempotent.
    """
    if target_name == DEVELOPMENT_TARGET:
        return
    history = warehouse.table(HISTORY_TABLE)
    if history.exists():
        existing_df = history.read().where(col("_timestamp") == _stamp(run_at))
        failures_df = anti_join(failures_df, existing_df.select("test_name").distinct())
    sk_id = surrogate_key("test_name", "test_failures_json", "_timestamp").alias(
        "sk_id"
    )
    history.append(failures_df.select(sk_id, "*"))


def record_failures(
    tables: TableProvider,
    checks: Sequence[Check],
    warehouse: Warehouse,
    run_at: datetime,
    target_name: str = DEVELOPMENT_TARGET,
) -> DataFrame:
    """Store and centralize the checks' failing rows, append them to the history and return them."""
    store_failures(tables, checks, warehouse)
    failures_df = centralize_failures(checks, warehouse, run_at)
    append_history(failures_df, warehouse, run_at, target_name)
    return failures_df


def centralize_source_defects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Store the failing rows of the five source checks and combine them in the central table."""
    warehouse = Warehouse(spark, target)
    return record_failures(
        Sources(spark, source), SOURCE_DEFECT_CHECKS, warehouse, run_at
    )


def replay_failure_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_load: int = LAST_LOAD,
) -> DataFrame:
    """Record negative totals and orphaned lines after the initial extract and each change load."""
    warehouse = Warehouse(spark, target)
    for sources in Sources(spark, source).states(last_load):
        run_at = get_load_time(sources.load_no)
        record_failures(
            sources, TRACKED_DEFECT_CHECKS, warehouse, run_at, PRODUCTION_TARGET
        )
    return warehouse.table(HISTORY_TABLE).read()
