"""Reconcile the aggregate tables against the fact tables using control totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.models.aggregates import AGGREGATE_INPUT_COLUMNS
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.checks import AggregatesEqual, TableProvider
from tallyhouse.storage.warehouse import Warehouse

RECONCILIATION_TABLE = "mart_reconciliation"

_BY_MONTH = {
    "group_by": ("order_month",),
    "other_group_by": ("trunc(order_date, 'month')",),
}

MART_RECONCILIATIONS = (
    AggregatesEqual(
        "fct_agg_monthly_gross_revenue",
        "gross_revenue",
        other="fct_orders",
        other_aggregate="sum(gross_item_sales_amount)",
        label="revenue",
        **_BY_MONTH,
    ),
    AggregatesEqual(
        "fct_agg_returned_orders_by_month",
        "returned_orders",
        other="fct_orders",
        other_aggregate="sum(return_count)",
        label="returns",
        **_BY_MONTH,
    ),
    AggregatesEqual(
        "fct_agg_customer_orders",
        "total_orders",
        other="fct_orders",
        other_aggregate="count(DISTINCT order_key)",
        label="customer_orders",
        group_by=("customer_key",),
    ),
    AggregatesEqual(
        "fct_agg_supplier_orders",
        "total_supplier_cost",
        other="fct_order_items",
        other_aggregate="sum(supplier_cost * quantity)",
        label="supplier_cost",
        group_by=("supplier_key",),
    ),
)


def compute_control_totals(
    tables: TableProvider, reconciliations: Sequence[AggregatesEqual]
) -> DataFrame:
    """Return the mart total, fact total and match status per reconciliation and group."""

    def select_totals(check: AggregatesEqual) -> DataFrame:
        group_key_expr = (
            " || ',' || ".join(f"string({key})" for key in check.group_by) or "''"
        )
        return check.compared(tables).select(
            lit(check.name).alias("reconciliation"),
            expr(group_key_expr).alias("group_key"),
            col("total").cast(GROSS_TOTAL_TYPE).alias("mart_value"),
            col("other_total").cast(GROSS_TOTAL_TYPE).alias("fact_value"),
            "status",
        )

    return union_all(map(select_totals, reconciliations))


def reconcile_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write and return the mart and fact control totals by month, customer and supplier."""
    star = Star.open(spark, source, built)
    order_columns = ("order_key", "order_date", "customer_key", "return_count")
    with star.computed_once(
        fct_order_items=(*AGGREGATE_INPUT_COLUMNS, "quantity", "supplier_cost"),
        fct_orders=(*order_columns, "gross_item_sales_amount"),
    ):
        totals = compute_control_totals(star, MART_RECONCILIATIONS)
        return Warehouse(spark, target).replace(RECONCILIATION_TABLE, totals)
