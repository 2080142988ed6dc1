"""Audits of the order feed that no single declared check covers."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from tallyhouse.functions.dates import period_start
from tallyhouse.functions.money import GROSS_TOTAL_TYPE, NET_TOTAL_TYPE
from tallyhouse.models.intermediate import priced
from tallyhouse.models.star import Star
from tallyhouse.operators.joins import skew_join
from tallyhouse.timeline import EXTRACTED_ON

# The order system stores whole cents, so allow this much rounding error per line item.
TOLERANCE_PER_LINE = Decimal("0.01")


def audit_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose header total does not reconcile with their line items.

    Customer tiers use header totals while revenue uses line items, so the two disagree for these
    orders. ``problem`` is ``no_lines``, ``incomplete`` (an amount is null) or ``different``.
    """
    star = Star.open(spark, source)
    line_totals_df = (
        priced(star["stg_line_items"])
        .groupBy("order_key")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(net_item_sales_amount) AS priced_lines"),
            expr(f"CAST(sum(net_item_sales_amount) AS {NET_TOTAL_TYPE}) AS lines_net"),
        )
    )
    exceeds_tolerance = expr(
        f"abs(total_price - lines_net) > line_count * {TOLERANCE_PER_LINE}"
    )
    problem = (
        when(isnull("line_count"), "no_lines")
        .when(expr("total_price IS NULL OR priced_lines < line_count"), "incomplete")
        .when(exceeds_tolerance, "different")
    )
    return (
        skew_join(star["stg_orders"], line_totals_df, "order_key", "left")
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .selectExpr("order_key", "order_date", "total_price", "lines_net", "problem")
    )


def audit_quiet_hours(
    spark: SparkSession, source: str, as_of: date = EXTRACTED_ON
) -> DataFrame:
    """Count the orders and the hours with no orders for each calendar day before ``as_of``.

    Reports omit periods with no orders, so feed outages are only visible here.
    """
    star = Star.open(spark, source, as_of=as_of)
    hour = period_start(col("order_time"), "hour").alias("date_hour")
    hourly_counts_df = star["stg_orders"].groupBy(hour).agg(count("*").alias("orders"))
    return (
        star["time_spine_hourly"]
        .join(hourly_counts_df, "date_hour", "left")
        .groupBy(expr("date(date_hour) AS date_day"))
        .agg(
            expr("coalesce(sum(orders), 0) AS order_count"),
            expr("count_if(orders IS NULL) AS quiet_hours"),
        )
        .where(col("date_day") < as_of)
    )


def audit_arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate dated orders by ingestion delay in days, with the cumulative share of orders.

    The incremental load ignores late-arriving orders (those loaded after a newer order). Use the
    delay at which ``share_arrived`` is high enough as the lookback window for routine backfills.
    """
    delay = expr("datediff(date(loaded_at), o_orderdate) AS delay_days")
    orders_by_delay_df = (
        Star.open(spark, source)["raw_orders"]
        .where("o_orderdate IS NOT NULL")
        .groupBy(delay)
        .agg(
            expr("count(*) AS order_count"),
            expr(f"CAST(sum(o_totalprice) AS {GROSS_TOTAL_TYPE}) AS total_price"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per delay_days value.
    cumulative_share = (
        "sum(order_count) OVER (ORDER BY delay_days) / sum(order_count) OVER ()"
    )
    return orders_by_delay_df.selectExpr("*", f"{cumulative_share} AS share_arrived")
