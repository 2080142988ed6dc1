"""Exact rolling seven-day active customer counts, updated as orders arrive.

A table stores each customer's active days as a bitmap with one bit per day. Each micro-batch sets
bits, and only newly set bits increment the daily counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyhouse.models.star import Star
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Run, Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    run_stream,
)
from tallyhouse.timeline import EXTRACTED_ON, Calendar

CUSTOMER_ACTIVITY = "customer_activity"
WEEKLY_CUSTOMERS = "weekly_customers_by_region"

ACTIVE_DAYS = 7
_BLOCK_DAYS = 32
_ACTIVITY_KEY = ["block_start", "customer_key"]


def _compute_active_days(orders: DataFrame) -> DataFrame:
    """Aggregate orders into a bitmap of active ``days`` per customer and block of days."""
    week_expr = f"sequence(order_date, order_date + {ACTIVE_DAYS - 1})"
    return (
        orders.selectExpr("customer_key", f"explode({week_expr}) AS day")
        .selectExpr("*", f"pmod(unix_date(day), {_BLOCK_DAYS}) AS bit")
        .groupBy("customer_key", expr("day - bit AS block_start"))
        .agg(expr("bit_or(shiftleft(1L, bit)) AS days"))
    )


def _find_new_active_days(activity: DataFrame, table: Table) -> DataFrame:
    """Return the blocks with new activity, with bitmaps of all ``days`` and of the ``new_days``."""
    if not table.exists():
        return activity.selectExpr("*", "days AS new_days")
    existing = table.lookup(activity.select(_ACTIVITY_KEY)).withColumnRenamed(
        "days", "known"
    )
    return (
        activity.join(existing, _ACTIVITY_KEY, "left")
        .fillna(0, "known")
        .selectExpr(*_ACTIVITY_KEY, "days | known AS days", "days & ~known AS new_days")
        .where("new_days != 0")
    )


def _count_newly_active_customers(
    new_activity: DataFrame, customers: DataFrame
) -> DataFrame:
    regions = customers.select("customer_key", "region").distinct()
    return (
        skew_join(new_activity, regions, "customer_key")
        .selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS bit")
        .where("getbit(new_days, bit) = 1")
        .groupBy(expr("block_start + bit AS date_day"), "region")
        .agg(count("*").alias("weekly_customers"))
    )


def stream_weekly_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: date = EXTRACTED_ON,
) -> DataFrame:
    """Maintain the count of customers who ordered in the last seven days, by day and region."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    activity = warehouse.table(CUSTOMER_ACTIVITY)
    counts = warehouse.table(WEEKLY_CUSTOMERS)

    def write_batch(orders: DataFrame, run: Run) -> None:
        with Scratch(spark) as scratch:
            active_days = scratch.save(_compute_active_days(orders))
            star = Star(sources)
            star.narrow("stg_customers", active_days, "customer_key")
            new_activity = scratch.save(_find_new_active_days(active_days, activity))
            deltas = _count_newly_active_customers(new_activity, star["dim_customers"])
            # Write the counts first: once the bitmaps are committed, a replay finds no new days.
            upsert_totals(counts, deltas, ["date_day", "region"], run)
            activity.upsert(new_activity.drop("new_days"), _ACTIVITY_KEY, run)

    orders = (
        pace.read(sources, "raw_orders")
        .selectExpr("o_custkey AS customer_key", "o_orderdate AS order_date")
        .dropna()
    )
    result = run_stream(orders, counts.name, warehouse, pace, write_batch)
    calendar = Calendar.around(as_of)
    day = col("date_day")
    return result.where((day >= calendar.start) & (day < calendar.end))
