"""Validate string columns against the varchar limits in their model contracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.contracts import CONTRACTS, get_varchar_limits, validate_contract
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.checks import ERROR, PASS, TableProvider


def build_contract_report(tables: TableProvider) -> DataFrame:
    """Count the values that exceed each varchar column's limit, in one pass per table.

    Raises ``SchemaError`` on a missing column, extra column or type mismatch.
    """
    counts = union_all(
        _count_length_violations(model, validate_contract(model, tables[model]))
        for model in CONTRACTS
    )
    return counts.selectExpr("*", f"if(too_long = 0, '{PASS}', '{ERROR}') AS status")


def _count_length_violations(model: str, df: DataFrame) -> DataFrame:
    count_exprs = ", ".join(
        f"struct('{model}', '{column}', {limit}, count_if(length({column}) > {limit}))"
        for column, limit in get_varchar_limits(model).items()
    )
    return df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts) AS (model, column_name, max_length, too_long)"
    )


def check_contracts(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Validate the six model contracts against the tables derived from the sources."""
    return build_contract_report(Star.open(spark, source, built))
