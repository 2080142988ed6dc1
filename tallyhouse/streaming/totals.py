"""Running totals over the order streams.

The state store tracks the rows already seen, so duplicates are counted once. The new rows in each
micro-batch are aggregated and added to the stored totals for their keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tallyhouse.functions import codes
from tallyhouse.functions.dates import period_start
from tallyhouse.functions.keys import row_digest
from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.table import Run
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    deduplicate_stream,
    run_stream,
    staged,
)

HOURLY_ORDERS = "hourly_orders"
ORDER_TOTALS = "order_totals"

LATE_AFTER_HOURS = 24


def _maintain_totals(
    events: DataFrame,
    table_name: str,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
    warehouse: Warehouse,
    pace: TriggerConfig,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``events`` and maintain their running totals by ``key`` in ``table_name``."""
    table = warehouse.table(table_name)

    def write_batch(new_events: DataFrame, run: Run) -> None:
        with staged(
            new_events.groupBy(*key).agg(*agg_exprs), warehouse.spark
        ) as deltas:
            upsert_totals(table, deltas, key, run, max_cols)

    return run_stream(
        deduplicate_stream(events), table_name, warehouse, pace, write_batch
    )


def stream_hourly_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts and booked value by order hour, including all late-arriving orders."""
    orders = pace.read(Sources(spark, source), "raw_orders").where(
        "o_ordertime IS NOT NULL"
    )
    events = orders.select(
        *row_digest(orders.columns),
        period_start(col("o_ordertime"), "hour").alias("order_hour"),
        codes.is_high_priority(col("o_orderpriority")).alias("is_high_priority"),
        expr(f"loaded_at > o_ordertime + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late"),
        "o_totalprice",
    )
    agg_exprs = [
        count("*").alias("order_count"),
        count_if("is_high_priority").alias("high_priority_orders"),
        count_if("is_late").alias("late_orders"),
        F.sum("o_totalprice").cast(GROSS_TOTAL_TYPE).alias("total_price"),
    ]
    warehouse = Warehouse(spark, target)
    return _maintain_totals(
        events, HOURLY_ORDERS, ["order_hour"], agg_exprs, warehouse, pace
    )


def stream_order_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Combine the order and line streams and maintain running totals for each order.

    Both streams upsert into the same row per order key, so the side that arrives first is retained
    indefinitely. Only rows with both an order and at least one line are returned.
    """
    sources = Sources(spark, source)
    raw_orders = pace.read(sources, "raw_orders")
    raw_lines = pace.read(sources, "raw_lineitem")
    orders = raw_orders.select(
        *row_digest(raw_orders.columns),
        expr("o_orderkey AS order_key"),
        expr("o_orderdate AS order_date"),
        expr("false AS is_line"),
    )
    lines = raw_lines.select(
        *row_digest(raw_lines.columns),
        expr("l_orderkey AS order_key"),
        expr("true AS is_line"),
        codes.is_return(col("l_returnflag")).alias("is_return"),
        "l_extendedprice",
    )
    events = union_all([orders, lines]).where("order_key IS NOT NULL")
    agg_exprs = [
        F.max("order_date").alias("order_date"),
        count_if("is_line").alias("line_count"),
        count_if("is_return").alias("return_count"),
        F.sum("l_extendedprice").cast("decimal(24,2)").alias("gross_item_sales_amount"),
        expr("any(NOT is_line) AS has_order"),
    ]
    warehouse = Warehouse(spark, target)
    max_cols = ["order_date", "has_order"]
    result = _maintain_totals(
        events, ORDER_TOTALS, ["order_key"], agg_exprs, warehouse, pace, max_cols
    )
    return result.where("has_order AND line_count > 0").drop("has_order")
