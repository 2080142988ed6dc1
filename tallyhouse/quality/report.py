"""Evaluate multiple data quality checks in a single Spark query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, when
from pyspark.sql.types import DataType, IntegralType

from tallyhouse.models.aggregates import AGGREGATE_INPUT_COLUMNS
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import (
    materialize_small_result,
    create_literal_df,
    union_all,
)
from tallyhouse.quality import suites
from tallyhouse.quality.checks import (
    ERROR,
    PASS,
    Check,
    Relationship,
    TableProvider,
    ValueCheck,
)

_CHECK_METADATA_SCHEMA = {
    "check_no": "int",
    "table_name": "string",
    "column_name": "string",
    "check_type": "string",
    "severity": "string",
}


class QualityError(RuntimeError):
    """Raised when a quality report contains error-level failures."""


def count_failures(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Count failures (``found``) per check index (``check_no``). Passing checks may have no row."""
    indexed = dict(enumerate(checks))
    value_checks = {
        idx: check for idx, check in indexed.items() if isinstance(check, ValueCheck)
    }
    count_dfs = [
        check.violations(tables).selectExpr(
            f"{idx} AS check_no", f"{check.failures_per_row} AS failures"
        )
        for idx, check in indexed.items()
        if idx not in value_checks
    ]
    if value_checks:
        count_dfs.append(_count_value_check_failures(tables, value_checks))
    return (
        union_all(count_dfs).groupBy("check_no").agg(F.sum("failures").alias("found"))
    )


def _count_value_check_failures(
    tables: TableProvider, checks: Mapping[int, ValueCheck]
) -> DataFrame:
    """Count value check failures with one scan per table and a shared aggregation.

    Parent and child keys are aggregated together to avoid a join. Partial aggregation reduces a
    skewed value to one row per task before the shuffle.
    """
    exprs_by_table: dict[str, list[Column]] = {}
    for idx, check in checks.items():
        value = when(check.is_suspect(), check.telling_value())
        dtype = check.value_type(tables)
        exprs_by_table.setdefault(check.table, []).extend(
            _build_value_columns(idx, value, dtype, in_parent=False)
        )
        if isinstance(check, Relationship):
            parent_key = col(check.parent_column)
            exprs_by_table.setdefault(check.parent, []).extend(
                _build_value_columns(idx, parent_key, dtype, in_parent=True)
            )

    fields = ("check_no", "number", "text", "in_parent")
    values_df = union_all(
        tables[table].select(
            stack(lit(len(exprs) // len(fields)), *exprs).alias(*fields)
        )
        for table, exprs in exprs_by_table.items()
    )
    when_clauses = (
        f"WHEN {idx} THEN {check.failures_per_value}" for idx, check in checks.items()
    )
    return (
        values_df.where("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("check_no", "number", "text")
        .agg(
            expr("count_if(NOT in_parent) AS suspects"), expr("any(in_parent) AS known")
        )
        .selectExpr(
            "check_no",
            f"bigint(CASE check_no {' '.join(when_clauses)} END) AS failures",
        )
    )


def _build_value_columns(
    check_no: int, value: Column, dtype: DataType, in_parent: bool
) -> list[Column]:
    """Build the columns of one ``stack`` row, casting the value to its comparison type.

    Integral values are then stored as bigint and all others as string.
    """
    value, null_lit = value.cast(dtype), lit(None)
    if isinstance(dtype, IntegralType):
        return [
            lit(check_no),
            value.cast("bigint"),
            null_lit.cast("string"),
            lit(in_parent),
        ]
    return [
        lit(check_no),
        null_lit.cast("bigint"),
        value.cast("string"),
        lit(in_parent),
    ]


def build_quality_report(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``.

    The status is ``pass`` if there are no failures, and the check's severity otherwise. Failed
    checks do not raise; use ``raise_on_errors`` to enforce the report.
    """
    counts = count_failures(tables, checks)
    metadata_rows = [
        (idx, check.table, check.column, check.kind, check.severity)
        for idx, check in enumerate(checks)
    ]
    return (
        create_literal_df(counts.sparkSession, metadata_rows, _CHECK_METADATA_SCHEMA)
        .join(counts, "check_no", "left")
        .selectExpr(
            "* EXCEPT (check_no, found)",
            "coalesce(found, 0) AS failures",
            f"if(found > 0, severity, '{PASS}') AS status",
        )
    )


def run_checks(
    tables: TableProvider, checks: Sequence[Check]
) -> dict[Check, tuple[int, str]]:
    """Run the checks eagerly and return each check's failure count and status."""
    counts_by_index = dict(count_failures(tables, checks).collect()) if checks else {}
    failures = {check: counts_by_index.get(idx, 0) for idx, check in enumerate(checks)}
    return {
        check: (count, check.severity if count else PASS)
        for check, count in failures.items()
    }


def raise_on_errors(report: DataFrame) -> None:
    """Raise ``QualityError`` if any report row has ``status`` ``error``. Warnings are ignored."""
    errors = report.where(f"status = '{ERROR}'").drop("status", "severity").collect()
    if errors:
        lines = (
            ", ".join(f"{name}={row[name]}" for name in row.asDict()) for row in errors
        )
        raise QualityError(
            "\n  ".join([f"{len(errors)} findings at error level:", *lines])
        )


def run_source_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return a quality report on the keys, relationships and codes of the raw tables."""
    return build_quality_report(Star.open(spark, source), suites.SOURCE_CHECKS)


def run_staging_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return a quality report on the keys, amounts and labels of the staging views."""
    return build_quality_report(Star.open(spark, source), suites.STAGING_CHECKS)


def core_checks_report(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Check the intermediate, dimension and fact tables derived from the sources."""
    star = Star.open(spark, source, built)
    net_column = suites.FACT_RECONCILIATION_CHECK.column
    with star.computed_once(
        fct_order_items=("order_item_key", "order_key", "nation_key", net_column),
        fct_orders=("order_key", "customer_key", net_column),
    ):
        return materialize_small_result(build_quality_report(star, suites.CORE_CHECKS))


def aggregate_checks_report(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Check the aggregate tables derived from the sources, including both business alerts."""
    star = Star.open(spark, source, built)
    with star.computed_once(fct_order_items=AGGREGATE_INPUT_COLUMNS):
        return materialize_small_result(
            build_quality_report(star, suites.AGGREGATE_CHECKS)
        )
