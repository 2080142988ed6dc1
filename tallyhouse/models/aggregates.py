"""Aggregations of the order item fact table by month, customer and supplier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc_nulls_last, expr, trunc

from tallyhouse.functions.money import GROSS_TOTAL_TYPE, NET_TOTAL_TYPE
from tallyhouse.operators.joins import count_duplicates, skew_join

# Order item fact columns used for the aggregates' grouping keys, counts and gross sales.
AGGREGATE_INPUT_COLUMNS = (
    "order_key",
    "order_date",
    "customer_key",
    "supplier_key",
    "is_return",
    "gross_item_sales_amount",
)

_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_name",
    "nation",
    "region",
    "market_segment",
)
_SUPPLIER_COLUMNS = ("supplier_key", "supplier_name", "nation", "region")
_SALES_TOTAL_EXPRS = (
    "orders AS total_orders",
    "items * copies AS total_order_items",
    f"CAST(gross * copies AS {GROSS_TOTAL_TYPE}) AS total_gross_sales",
    f"CAST(net * copies AS {NET_TOTAL_TYPE}) AS total_net_sales",
)


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return trunc("order_date", "month").alias("order_month")


def gross_revenue() -> Column:
    """Sum gross sales amounts as an exact decimal."""
    return (
        F.sum("gross_item_sales_amount").cast(GROSS_TOTAL_TYPE).alias("gross_revenue")
    )


def monthly_gross_revenue(items: DataFrame) -> DataFrame:
    """Sum gross revenue by order month, including returns. Null dates form their own group."""
    return items.groupBy(order_month()).agg(gross_revenue())


def monthly_returns(items: DataFrame) -> DataFrame:
    """Compute the returned line item count and return rate by order month, newest first."""
    return (
        items.groupBy(order_month())
        .agg(count_if("is_return").alias("returns"), count("*").alias("row_count"))
        .selectExpr(
            "order_month",
            "returns AS returned_orders",
            "returns / row_count AS return_rate",
            "row_count",
        )
        .orderBy(desc_nulls_last("order_month"))
    )


def customer_orders(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, sales and returns by customer."""
    sales_df = _aggregate_sales_by_party(
        items,
        customers.withColumnRenamed("name", "customer_name"),
        _CUSTOMER_COLUMNS,
        count_if("is_return").alias("returns"),
        count("gross_item_sales_amount").alias("priced_items"),
    )
    return sales_df.selectExpr(
        *_CUSTOMER_COLUMNS,
        *_SALES_TOTAL_EXPRS,
        "returns * copies AS total_returns",
        "try_divide(double(gross), priced_items) AS avg_order_item_value",
    )


def supplier_orders(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate orders, sales, cost of goods sold and gross margin by supplier."""
    total_cost = expr("sum(supplier_cost * quantity) AS cost")
    return (
        _aggregate_sales_by_party(items, suppliers, _SUPPLIER_COLUMNS, total_cost)
        .selectExpr(
            *_SUPPLIER_COLUMNS,
            *_SALES_TOTAL_EXPRS,
            f"CAST(cost * copies AS {GROSS_TOTAL_TYPE}) AS total_supplier_cost",
        )
        .selectExpr("*", "total_gross_sales - total_supplier_cost AS gross_margin")
    )


def _aggregate_sales_by_party(
    items: DataFrame,
    dimension_df: DataFrame,
    dimension_columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate items by customer or supplier and join the dimension attributes.

    The first of ``dimension_columns`` is the join key. Items are aggregated to one row per key
    before the join to avoid skew.
    """
    join_key = dimension_columns[0]
    totals_df = items.groupBy(join_key).agg(
        # FILTER makes Spark count distinct orders separately instead of shuffling sums per order.
        expr(
            "count(DISTINCT order_key) FILTER (WHERE order_key IS NOT NULL) AS orders"
        ),
        count("*").alias("items"),
        F.sum("gross_item_sales_amount").alias("gross"),
        F.sum("net_item_sales_amount").alias("net"),
        *extra_aggs,
    )
    return skew_join(
        count_duplicates(dimension_df.selectExpr(*dimension_columns)),
        totals_df,
        join_key,
    )
