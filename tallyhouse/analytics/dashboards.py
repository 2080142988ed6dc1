"""Order dashboard tables and paginated browsing of the order item fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.money import GROSS_TOTAL_TYPE, ratio
from tallyhouse.models.aggregates import order_month
from tallyhouse.models.star import Star, warn_if_deprecated
from tallyhouse.operators.joins import count_duplicates
from tallyhouse.operators.paging import pages

_DEFAULT_BROWSE_COLUMNS = (
    "order_item_key",
    "order_key",
    "order_date",
    "part_key",
    "supplier_key",
    "gross_item_sales_amount",
)


def active_orders_trend(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return open orders by order month, with a running total and MoM and YoY growth."""
    monthly_orders = (
        Star.open(spark, source, built)["fct_orders"]
        .where("order_date IS NOT NULL")
        .groupBy(order_month())
        .agg(
            expr("count(*) AS total_orders"),
            expr("count_if(status_label = 'open') AS open_orders"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(expr("year(order_month) * 12 + month(order_month)"))

    def compute_growth(lag_months: int) -> Column:
        prior_count = F.sum("open_orders").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(col("open_orders"), prior_count)

    return monthly_orders.withColumns(
        {
            "open_orders_to_date": F.sum("open_orders").over(month_window),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def business_pulse(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return monthly orders, revenue, and active and new customers, by region and in total."""
    star = Star.open(spark, source, built)
    # Pre-aggregate by customer and month so that large customers do not skew later stages.
    customer_months = (
        star["fct_orders"]
        .where("order_date IS NOT NULL")
        .groupBy("customer_key", order_month())
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(is_high_priority) AS urgent"),
            expr("sum(gross_item_sales_amount) AS revenue"),
        )
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY customer_key) AS first_month"
        )
    )
    # A customer in multiple regions is counted in each, but only once in the overall total.
    regions = count_duplicates(
        star["dim_customers"].select("customer_key", "region")
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY customer_key ORDER BY region) AS listing"
    )
    return (
        customer_months.join(regions, "customer_key", "left")
        .fillna(1, ["copies", "listing"])
        .selectExpr("*", "explode(array(false, true)) AS is_total")
        .selectExpr(
            "*", "customer_key IS NOT NULL AND (listing = 1 OR NOT is_total) AS counts"
        )
        .groupBy(
            "order_month", "is_total", expr("if(is_total, NULL, region) AS region")
        )
        .agg(
            expr("sum(orders * copies) AS order_count"),
            expr("sum(urgent * copies) AS high_priority_orders"),
            expr(f"CAST(sum(revenue * copies) AS {GROSS_TOTAL_TYPE}) AS total_revenue"),
            expr("count_if(counts) AS total_customers"),
            expr("count_if(counts AND order_month = first_month) AS new_customers"),
        )
    )


def browse_pages(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    model: str = "fct_order_items",
    columns: Sequence[str] | None = None,
    page_size: int = 10,
    offsets: Sequence[int] = (0, 10, 1000),
) -> DataFrame:
    """Paginate a model deterministically, ordered by the first selected column.

    Defaults to the identifying columns of ``fct_order_items``, or all columns of any other model.
    """
    warn_if_deprecated(model)
    columns = columns or (
        _DEFAULT_BROWSE_COLUMNS if model == "fct_order_items" else ["*"]
    )
    return pages(
        Star.open(spark, source, built)[model].selectExpr(*columns), page_size, offsets
    )
