"""Growth and forecasts by customer region.

Orders are pre-aggregated by region and month. Regressions are computed as aggregates of those rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lit

from tallyhouse.functions.dates import months_since
from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.models.aggregates import order_month
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import materialize_small_result
from tallyhouse.operators.joins import count_duplicates, skew_join
from tallyhouse.timeline import EXTRACTED_ON

# The month whose fitted order volume is reported as the baseline.
BASE_MONTH = date(2020, 1, 1)
# Half-life, in months, of the exponential decay used to compute each region's revenue share.
SHARE_HALF_LIFE = 24


def order_growth_fit(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    as_of: date = EXTRACTED_ON,
) -> DataFrame:
    """Fit a log-linear least-squares trend to each region's distinct orders per complete month."""
    star = Star.open(spark, source, built)
    orders = star["fct_orders"].where(col("order_date") < as_of.replace(day=1))
    regions = star["dim_customers"].select("customer_key", "region").distinct()
    return (
        skew_join(orders, regions, "customer_key")
        .groupBy("region", months_since(col("order_date"), lit(BASE_MONTH)).alias("x"))
        .agg(expr("ln(count(DISTINCT order_key)) AS y"))
        .groupBy("region")
        .agg(
            expr("count(*) AS month_count"),
            expr("exp(regr_intercept(y, x)) AS base_orders"),
            expr("exp(12 * regr_slope(y, x)) AS yearly_growth_factor"),
        )
        .where("month_count >= 2")
    )


def forecast(
    monthly_revenue: DataFrame, start_month: date, horizon_months: int
) -> DataFrame:
    """Forecast ``revenue`` by ``region`` and ``order_month`` from history before ``start_month``.

    Regional series are noisy, so trend and seasonality are fitted on total revenue and allocated
    by each region's recent share. ``monthly_revenue`` must also include an ``orders`` count.
    """
    history = monthly_revenue.where(col("order_month") < start_month).select(
        "region",
        months_since(col("order_month"), lit(start_month)).alias("x"),
        expr("greatest(double(revenue), 0) AS revenue"),
        "orders",
    )
    region_shares = (
        history.groupBy("region")
        .agg(expr(f"sum(revenue * pow(2, x / {SHARE_HALF_LIFE})) AS weight"))
        .selectExpr("region", "try_divide(weight, sum(weight) OVER ()) AS share")
        .selectExpr("*", f"explode(sequence(0, {horizon_months - 1:d})) AS x")
    )
    return region_shares.join(
        _forecast_total_revenue(history, horizon_months), "x", "left"
    ).select(
        "region",
        add_months(lit(start_month), "x").alias("order_month"),
        expr("coalesce(share * revenue, 0) AS forecast_revenue"),
    )


def _forecast_total_revenue(history: DataFrame, horizon_months: int) -> DataFrame:
    """Forecast total revenue with a log-linear fit: one slope and an intercept per calendar month.

    All months are included, weighted by order count so that an old outlier date cannot distort the
    fit. Calendar months with no history use the mean intercept.
    """
    seasonal_stats = (
        history.groupBy("x")
        .agg(expr("ln(sum(revenue)) AS y"), expr("double(sum(orders)) AS w"))
        .where("y IS NOT NULL")
        .groupBy(expr("pmod(x, 12) AS season"))
        .agg(
            expr(
                "struct(sum(w * x) / sum(w) AS x, sum(w * y) / sum(w) AS y) AS centre"
            ),
            expr("sum(w * x * y) - sum(w * x) / sum(w) * sum(w * y) AS sxy"),
            expr("sum(w * x * x) - sum(w * x) / sum(w) * sum(w * x) AS sxx"),
        )
    )
    model_params = seasonal_stats.selectExpr(
        "coalesce(try_divide(sum(sxy), sum(sxx)), 0) AS slope",
        "map_from_entries(collect_list(struct(season, centre))) AS centres",
        "struct(avg(centre.x) AS x, avg(centre.y) AS y) AS overall",
    )
    return (
        model_params.selectExpr(
            "*", f"explode(sequence(0, {horizon_months - 1:d})) AS x"
        )
        .selectExpr(
            "x", "slope", "coalesce(try_element_at(centres, x % 12), overall) AS centre"
        )
        .selectExpr("x", "exp(centre.y + slope * (x - centre.x)) AS revenue")
    )


def revenue_forecast(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    start_month: date = date(2025, 5, 1),
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast each region's monthly revenue from earlier orders only, alongside actual revenue."""
    star = Star.open(spark, source, built)
    customer_months = (
        star["fct_orders"]
        .groupBy("customer_key", order_month())
        .agg(
            F.sum("gross_item_sales_amount").alias("revenue"),
            count("*").alias("orders"),
        )
    )
    regions = count_duplicates(star["dim_customers"].select("customer_key", "region"))
    monthly_revenue = materialize_small_result(
        customer_months.join(regions, "customer_key")
        .groupBy("region", "order_month")
        .agg(
            expr("sum(revenue * copies) AS revenue"),
            expr("sum(orders * copies) AS orders"),
        )
    )
    actuals = monthly_revenue.drop("orders").toDF(
        "actual_region", "actual_month", "revenue"
    )
    return (
        forecast(monthly_revenue, start_month, horizon_months)
        .join(
            actuals,
            expr("region <=> actual_region AND order_month = actual_month"),
            "left",
        )
        .selectExpr(
            "region",
            "order_month",
            f"CAST(coalesce(revenue, 0) AS {GROSS_TOTAL_TYPE}) AS actual_revenue",
            "forecast_revenue",
        )
    )
