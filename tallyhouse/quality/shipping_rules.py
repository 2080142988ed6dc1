"""Custom order and shipping rules that the built-in check types cannot express."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.checks import WARN, Check
from tallyhouse.quality.custom import Condition, FailingRowsQuery
from tallyhouse.quality.failures import get_failure_table, store_failures
from tallyhouse.storage.warehouse import Warehouse

# The REBALANCE hints are needed because AQE skips skew join optimization when either side comes
# directly from an aggregate.
SHIPPING_RULES = (
    Condition("raw_lineitem", "ship_not_after_receipt", "l_shipdate <= l_receiptdate"),
    Condition(
        "raw_orders",
        "time_on_order_date",
        "date(o_ordertime) = o_orderdate",
        severity=WARN,
    ),
    FailingRowsQuery(
        "raw_lineitem",
        "shipped_before_order",
        """
        SELECT * FROM {raw_lineitem} SEMI JOIN (
            SELECT /*+ REBALANCE */ o_orderkey, min(o_orderdate) AS ordered_on
            FROM {raw_orders} GROUP BY o_orderkey
        ) ON l_orderkey = o_orderkey AND l_shipdate < ordered_on
        """,
    ),
    FailingRowsQuery(
        "raw_orders",
        "fulfilled_with_open_lines",
        """
        SELECT * FROM {raw_orders} SEMI JOIN (
            SELECT /*+ REBALANCE */ DISTINCT l_orderkey FROM {raw_lineitem} WHERE l_linestatus = 'O'
        ) ON l_orderkey = o_orderkey AND o_orderstatus = 'F'
        """,
    ),
)

# Candidate column names for the order key and line number of a failing row.
_KEY_COLUMN_ALIASES = {
    "order_key": ("order_key", "o_orderkey", "l_orderkey"),
    "line_number": ("line_number", "l_linenumber"),
}


def rule_offenders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
    checks: Sequence[Check] = SHIPPING_RULES,
) -> DataFrame:
    """Store each check's failing rows and return their order keys and line numbers."""
    warehouse, checks = Warehouse(spark, target), [
        replace(c, store_failures=True) for c in checks
    ]
    store_failures(Star.open(spark, source, built), checks, warehouse)

    def read_failure_keys(check: Check) -> DataFrame:
        failures_df = get_failure_table(warehouse, check).read()
        columns = {"check_name": lit(check.name), "severity": lit(check.severity)}
        for name, aliases in _KEY_COLUMN_ALIASES.items():
            key_expr = next(
                (alias for alias in aliases if alias in failures_df.columns), "NULL"
            )
            columns[name] = expr(key_expr).cast("bigint")
        return failures_df.select(*columns.values()).toDF(*columns)

    return union_all(map(read_failure_keys, checks))
