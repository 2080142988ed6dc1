"""Saved metric queries, materialised as tables for SQL-only tools."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.metrics.query import query_metrics
from tallyhouse.metrics.reports import DAILY_DIMENSIONS, ORDER_METRICS, REPORTING_START
from tallyhouse.metrics.slicing import since
from tallyhouse.models.star import Star
from tallyhouse.storage.warehouse import Warehouse

EXPORT_SCHEMA = "semantic_layer"

# Maps each exported table name to its query.
SAVED_QUERIES: dict[str, Callable[[Star], DataFrame]] = {
    "monthly_revenue_summary": partial(
        query_metrics,
        metrics=ORDER_METRICS,
        group_by={
            "order_month": "metric_time__month",
            "order_status_code": "order_status_code",
        },
        where=[since("metric_time", REPORTING_START)],
    ),
    "sales_metrics_by_region": partial(
        query_metrics,
        metrics=["total_revenue", "total_expense", "total_profit"],
        group_by={
            "order_date": "metric_time__day",
            "region": "customer__region",
            "nation": "customer__nation",
        },
    ),
    "cumulative_revenue": partial(
        query_metrics, metrics=["cumulative_revenue_ttm"], group_by=DAILY_DIMENSIONS
    ),
}


def export_saved_query(star: Star, warehouse: Warehouse, query_name: str) -> DataFrame:
    """Overwrite ``semantic_layer.<query_name>`` with the query result and read the table back."""
    return warehouse.export(EXPORT_SCHEMA, query_name, SAVED_QUERIES[query_name](star))


def export_monthly_revenue_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export monthly revenue, customers and revenue per customer by order status."""
    star = Star.open(spark, source, built)
    warehouse = Warehouse(spark, target)
    return export_saved_query(star, warehouse, "monthly_revenue_summary")


def export_sales_metrics_by_region(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export daily revenue, expense and profit by customer region and nation."""
    star = Star.open(spark, source, built)
    warehouse = Warehouse(spark, target)
    return export_saved_query(star, warehouse, "sales_metrics_by_region")


def export_cumulative_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export trailing twelve-month (TTM) revenue for each calendar day."""
    star = Star.open(spark, source, built)
    warehouse = Warehouse(spark, target)
    return export_saved_query(star, warehouse, "cumulative_revenue")
