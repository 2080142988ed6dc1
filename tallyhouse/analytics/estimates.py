"""Low-cost approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.functions.dates import explode_periods
from tallyhouse.metrics.definitions import METRICS
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import count_duplicates, skew_join
from tallyhouse.storage.warehouse import Warehouse

DAILY_CUSTOMER_SKETCHES = "daily_customer_sketches"

# 2^13 HyperLogLog registers give a standard error of about 1.2% in 8 KB.
HLL_LG_CONFIG_K = 13
# Each distribution is summarized by this many evenly spaced quantiles, with a relative rank error
# of at most 1 / QUANTILE_ACCURACY. The combined rank error is at most 0.15% of the rows.
PROFILE_POINTS = 500
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, a key's count is off by less than 0.1% of all rows. A 0.75% threshold
# therefore reports every key with a share above 1% and none with a share below 0.5%.
MAX_TRACKED_KEYS = 3000
HEAVY_HITTER_MIN_SHARE = 0.0075
# Merge sketches in this many groups first, so that no single task receives every partial sketch.
NUM_MERGE_GROUPS = 256

# Source table and key column for each entity.
_KEY_COLUMNS = {
    "supplier": ("raw_lineitem", "l_suppkey"),
    "product": ("raw_lineitem", "l_partkey"),
    "customer": ("raw_orders", "o_custkey"),
}


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("customers")


def _estimate_distinct_count(sketches: Column) -> Column:
    # A null starts the union with an empty sketch of another size, hence allowDifferentLgConfigK.
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def approx_active_customers(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Estimate rolling weekly and monthly active customers per day from daily HLL sketches."""
    star = Star.open(spark, source, built)
    order_date = col("order_date")
    day = col("date_day")
    week = METRICS["weekly_customers"].window
    month = METRICS["monthly_customers"].window
    weekly_sketches = when(day < week.expiry(order_date), col("customers"))
    return (
        star["fct_orders"]
        .where("order_date IS NOT NULL AND customer_key IS NOT NULL")
        .groupBy(order_date)
        .agg(_customer_sketch())
        .withColumn(
            "date_day", explode(sequence(order_date, month.expiry(order_date) - 1))
        )
        .where((day >= star.calendar.start) & (day < star.calendar.end))
        .groupBy(day)
        .agg(
            _estimate_distinct_count(weekly_sketches).alias("weekly_customers"),
            _estimate_distinct_count(col("customers")).alias("monthly_customers"),
        )
    )


def approx_customers_by_grain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Persist daily customer sketches by region and roll them up to coarser time grains."""
    star = Star.open(spark, source, built)
    regions = star["dim_customers"].select("customer_key", "region").distinct()
    daily = (
        skew_join(
            star["fct_orders"].where("order_date IS NOT NULL"), regions, "customer_key"
        )
        .groupBy("order_date", "region")
        .agg(_customer_sketch())
    )
    return rollup_customer_sketches(
        Warehouse(spark, target).replace(DAILY_CUSTOMER_SKETCHES, daily)
    )


def rollup_customer_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by region and week, month, quarter and year from sketches."""
    return (
        daily_sketches.select("*", explode_periods(col("order_date")))
        .groupBy("grain", "period_start", "region")
        .agg(_estimate_distinct_count(col("customers")).alias("total_customers"))
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order revenue by year and market segment.

    An order counts once per matching customer dimension row. Sketches do not support weights, so
    orders are summarized per duplicate count, and quantiles are read from the weighted summaries.
    """
    star = Star.open(spark, source, built)
    orders = star["fct_orders"].selectExpr(
        "customer_key",
        "year(order_date) AS order_year",
        "gross_item_sales_amount AS revenue",
    )
    segments = count_duplicates(
        star["dim_customers"].selectExpr(
            "customer_key", "market_segment customer_market_segment"
        )
    )
    group_cols = ["order_year", "customer_market_segment"]
    ranks = ", ".join(
        f"{(point + 0.5) / PROFILE_POINTS}D" for point in range(PROFILE_POINTS)
    )
    points = (
        skew_join(orders.where("revenue IS NOT NULL"), segments, "customer_key", "left")
        .groupBy(*group_cols, "copies")
        .agg(
            expr("count(*) * coalesce(copies, 1) AS weight"),
            expr(
                f"percentile_approx(revenue, array({ranks}), {QUANTILE_ACCURACY}) AS profile"
            ),
        )
        .selectExpr(*group_cols, "weight", "explode(profile) AS revenue")
    )
    group_window = Window.partitionBy(group_cols)
    cdf = F.sum("weight").over(group_window.orderBy("revenue")) / F.sum("weight").over(
        group_window
    )
    quantiles = [
        expr(f"min(revenue) FILTER (WHERE reached >= {probability}) AS {name}")
        for name, probability in QUANTILES.items()
    ]
    order_count = expr(f"sum(weight) DIV {PROFILE_POINTS} AS order_count")
    return (
        points.withColumn("reached", cdf)
        .groupBy(group_cols)
        .agg(order_count, *quantiles)
    )


def find_heavy_hitters(entity_keys: DataFrame) -> DataFrame:
    """Find ``entity_key`` values that make up a large share of an ``entity``'s rows, in one pass.

    Each task keeps a fixed number of counters, which avoids shuffling the input rows.
    """
    sketches = (
        entity_keys.where("entity_key IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("entity", "merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(entity_key, {MAX_TRACKED_KEYS}) AS counters"
            ),
            expr("count(*) AS total_rows"),
        )
        .groupBy("entity")
        .agg(
            expr(f"approx_top_k_combine(counters, {MAX_TRACKED_KEYS}) AS counters"),
            expr("sum(total_rows) AS total_rows"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(counters, {MAX_TRACKED_KEYS}))"
    return sketches.selectExpr(
        "entity", f"{top_k_expr} AS (entity_key, estimated_rows)", "total_rows"
    ).where(f"estimated_rows >= total_rows * {HEAVY_HITTER_MIN_SHARE}")


def approx_dominant_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find suppliers, products and customers with about 1% or more of the line items or orders."""
    star = Star.open(spark, source)
    return find_heavy_hitters(
        union_all(
            star[table].selectExpr(f"'{entity}' AS entity", f"{column} AS entity_key")
            for entity, (table, column) in _KEY_COLUMNS.items()
        )
    )
