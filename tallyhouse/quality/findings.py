"""Drill down from the failure counts in quality reports to the failing rows, by defect type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import NET_TOTAL_TYPE
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import materialize_small_result, union_all
from tallyhouse.operators.joins import count_duplicates
from tallyhouse.quality import suites
from tallyhouse.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
)
from tallyhouse.quality.failures import get_failure_table, store_failures
from tallyhouse.sources.schemas import CHANGE_LOGS
from tallyhouse.storage.warehouse import Warehouse

_ROW_KEYS = {"stg_orders": "order_key", "stg_suppliers": "supplier_key"}


def _filter_checks_by_type(
    check_type: type[Check], checks: tuple[Check, ...] = suites.ALL_CHECKS
) -> list[Check]:
    return [check for check in checks if isinstance(check, check_type)]


def _label_failures(
    check: Check, violations_df: DataFrame, table_name_col: str, *columns: str
) -> DataFrame:
    return violations_df.selectExpr(
        f"'{check.table}' AS {table_name_col}",
        f"'{check.column}' AS column_name",
        *columns,
    )


def find_duplicate_source_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate keys in the raw tables. Composite keys appear as staging surrogate keys."""
    star = Star.open(spark, source)
    duplicates_by_table = {
        check.table: check.violations(star).selectExpr(
            f"string({check.column})", "n_records"
        )
        for check in _filter_checks_by_type(Unique, suites.SOURCE_CHECKS)
    }
    for table in ("raw_partsupp", "raw_lineitem"):
        # Hash only the duplicate keys, so just two numeric columns are shuffled per row.
        key_cols = CHANGE_LOGS[table].key
        duplicates_df = count_duplicates(star[table].select(*key_cols)).where(
            "copies > 1"
        )
        duplicates_by_table[table] = duplicates_df.select(
            surrogate_key(*key_cols), "copies"
        )
    return union_all(
        keys_df.select(lit(table), "*").toDF("table_name", "key_value", "n_records")
        for table, keys_df in duplicates_by_table.items()
    )


def find_missing_values(
    spark: SparkSession, source: str, warehouse_path: str | None = None
) -> DataFrame:
    """Return staged orders with a null key and order items whose supplier has a null nation key."""
    star = Star.open(spark, source, warehouse_path)
    if not warehouse_path:
        # Only these suppliers' lines can fail, so filter to them before joining to orders.
        null_nation_suppliers_df = star["stg_suppliers"].where("nation_key IS NULL")
        star.narrow("stg_line_items", null_nation_suppliers_df, "supplier_key")
    columns_by_check = {
        NotNull("stg_orders", "order_key"): (
            "NULL AS supplier_key",
            "total_price AS amount",
        ),
        NotNull("fct_order_items", "nation_key"): (
            "supplier_key",
            "gross_item_sales_amount AS amount",
        ),
    }
    order_cols = ("order_key", "customer_key", "order_date")
    return union_all(
        _label_failures(check, check.violations(star), "model", *order_cols, *columns)
        for check, columns in columns_by_check.items()
    )


def find_unaccepted_values(
    spark: SparkSession, source: str, warehouse_path: str | None = None
) -> DataFrame:
    """Return each value that fails an accepted-values check, with its row count."""
    star = Star.open(spark, source, warehouse_path)
    return union_all(
        _label_failures(
            check,
            check.violations(star).toDF("found_value", "n_records"),
            "table_name",
            "*",
        )
        for check in _filter_checks_by_type(AcceptedValues)
    )


def find_orphaned_keys(
    spark: SparkSession, source: str, warehouse_path: str | None = None
) -> DataFrame:
    """Return each orphaned foreign key in the declared relationships, with its row count."""
    star = Star.open(spark, source, warehouse_path)
    return union_all(
        _label_failures(
            check,
            check.missing_keys(star).toDF("missing_key", "n_records"),
            "table_name",
            "*",
        )
        for check in _filter_checks_by_type(Relationship)
    )


def find_negative_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with a negative total and suppliers with a negative balance."""
    star = Star.open(spark, source)
    return union_all(
        _label_failures(
            check,
            check.violations(star),
            "model",
            f"'{check.severity}' AS severity",
            f"{_ROW_KEYS[check.table]} AS row_key",
            f"{check.column} AS amount",
        )
        for check in _filter_checks_by_type(NonNegative)
    )


def audit_suppliers_out_of_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse_path: str | None = None,
    column: str = "total_orders",
    min_value: float | None = 0,
    max_value: float | None = suites.MAX_ORDERS_PER_SUPPLIER,
) -> DataFrame:
    """Store and return the suppliers whose summary has ``column`` outside the inclusive bounds."""
    check = Between(
        "fct_agg_supplier_orders",
        column,
        min_value,
        max_value,
        store_failures=True,
        stored_fields=("supplier_key", "supplier_name", "nation", "region", column),
    )
    warehouse = Warehouse(spark, target)
    store_failures(Star.open(spark, source, warehouse_path), [check], warehouse)
    return get_failure_table(warehouse, check).read()


def find_unreconciled_orders(
    spark: SparkSession, source: str, warehouse_path: str | None = None
) -> DataFrame:
    """Return orders whose net sales differ between the order items and orders fact tables."""
    return suites.FACT_RECONCILIATION_CHECK.violations(
        Star.open(spark, source, warehouse_path)
    ).selectExpr(
        "order_key",
        f"CAST(total AS {NET_TOTAL_TYPE}) AS items_net",
        f"CAST(other_total AS {NET_TOTAL_TYPE}) AS orders_net",
        "problem",
    )


def check_latest_return_rate(
    spark: SparkSession, source: str, warehouse_path: str | None = None
) -> DataFrame:
    """Return the latest month if its line item return rate exceeds 50%, otherwise no rows."""
    check = suites.RETURN_RATE_CHECK
    star = Star.open(spark, source, warehouse_path)
    # Materialize the table: the check reads it twice, and it has only one row per month.
    return check.violations({check.table: materialize_small_result(star[check.table])})
