"""Sales fact tables at line item and order grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tallyhouse.functions.money import AMOUNT_COLUMNS
from tallyhouse.models.contracts import CONTRACTS
from tallyhouse.models.intermediate import (
    add_key_and_amounts,
    priced,
    join_order_headers,
)
from tallyhouse.operators.joins import count_duplicates, skew_join

_ORDER_TOTAL_COLUMNS = ("return_count", *AMOUNT_COLUMNS)


def item_fact(order_items: DataFrame, offers: DataFrame) -> DataFrame:
    """Build the item fact with supplier cost and nation, dropping items with no matching offer."""
    return _to_item_fact(_join_offers(order_items, offers))


def item_fact_from_lines(
    orders: DataFrame, line_items: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build the same result as ``item_fact`` when ``int_order_items`` is not materialized.

    Pricing columns are computed after both joins, which halves the row width in both shuffles.
    """
    joined_df = _join_offers(join_order_headers(line_items, orders), offers)
    return _to_item_fact(add_key_and_amounts(joined_df))


def _join_offers(line_items: DataFrame, offers: DataFrame) -> DataFrame:
    offer_lookup_df = offers.selectExpr(
        "part_key", "supplier_key", "nation_key", "cost AS supplier_cost"
    )
    return line_items.join(offer_lookup_df, ["part_key", "supplier_key"])


def _to_item_fact(items: DataFrame) -> DataFrame:
    return items.withColumn("order_item_count", lit(1)).selectExpr(
        *CONTRACTS["fct_order_items"]
    )


def order_fact(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build the order fact with item totals per order key, dropping orders with no line items."""
    return _join_order_totals(orders, _aggregate_by_order(order_items))


def order_fact_from_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build the same result as ``order_fact`` when ``int_order_items`` is not materialized.

    Duplicate order keys fan out line items in ``int_order_items``. Aggregating staged line items
    first and multiplying by the duplicate count gives the same totals while shuffling one row per
    order instead of every line item.
    """
    duplicates_df = count_duplicates(orders.select("order_key")).where("copies > 1")
    totals_df = _aggregate_by_order(priced(line_items)).join(
        duplicates_df, "order_key", "left"
    )
    weighted_exprs = (
        f"coalesce(copies * {column}, {column}) AS {column}"
        for column in _ORDER_TOTAL_COLUMNS
    )
    return _join_order_totals(
        orders, totals_df.selectExpr("order_key", *weighted_exprs)
    )


def _aggregate_by_order(line_items: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(column).alias(column) for column in AMOUNT_COLUMNS]
    return line_items.groupBy("order_key").agg(
        count_if("is_return").alias("return_count"), *sum_exprs
    )


def _join_order_totals(orders: DataFrame, totals_df: DataFrame) -> DataFrame:
    contract = CONTRACTS["fct_orders"]
    cast_exprs = (
        f"CAST({column} AS {contract[column]}) AS {column}"
        for column in _ORDER_TOTAL_COLUMNS
    )
    return (
        skew_join(orders, totals_df.selectExpr("order_key", *cast_exprs), "order_key")
        .withColumn("order_count", lit(1))
        .selectExpr(*contract)
    )
