"""Predefined metric reports, read from the ``built`` warehouse if given, else from the sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DATE_GRAINS, explode_periods
from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.metrics.definitions import METRICS, CumulativeMetric
from tallyhouse.metrics.query import first_of_period, query_breakdowns, query_metrics
from tallyhouse.metrics.slicing import one_of, since
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import materialize_small_result, union_all

# Default start date for reports on recent activity.
REPORTING_START = date(2024, 1, 1)

ORDER_METRICS = ("total_revenue", "total_customers", "average_revenue_per_customer")
CUMULATIVE_METRICS = tuple(
    name for name in METRICS if isinstance(METRICS[name], CumulativeMetric)
)
ORDER_ATTRIBUTES = (
    "order_status_code",
    "order_status_label",
    "order_priority_code",
    "order_priority_label",
    "is_high_priority",
    "clerk_on_order",
)
DAILY_DIMENSIONS = {"date_day": "metric_time__day"}


def business_totals(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return the grand totals of all non-cumulative metrics in a single row."""
    metrics = [name for name in METRICS if name not in CUMULATIVE_METRICS]
    return query_metrics(Star.open(spark, source, built), metrics)


def orders_by_time_grain(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return revenue, customers and revenue per customer by day, week, month, quarter and year."""
    breakdowns = {grain: f"metric_time__{grain}" for grain in DATE_GRAINS}
    report_df = query_breakdowns(
        Star.open(spark, source, built), ORDER_METRICS, breakdowns
    )
    return report_df.toDF("grain", "period_start", *ORDER_METRICS)


def orders_by_hour(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return order metrics by order time, truncated to the hour."""
    return query_metrics(
        Star.open(spark, source, built),
        ORDER_METRICS,
        {"order_hour": "order_time"},
        grain="hour",
    )


def orders_by_attribute(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return order metrics broken down separately by status, priority and clerk."""
    breakdowns = {name: name for name in ORDER_ATTRIBUTES}
    report_df = query_breakdowns(
        Star.open(spark, source, built), ORDER_METRICS, breakdowns
    )
    return report_df.toDF("dimension", "dimension_value", *ORDER_METRICS)


def items_by_fulfilment_month(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return units and sales broken down separately by ship, commit and receipt month."""
    metrics = [
        "total_items_sold",
        "total_gross_sales",
        "average_gross_sales",
        "average_items_per_sale",
    ]
    breakdowns = {
        role: f"{role}__month" for role in ("ship_date", "commit_date", "receipt_date")
    }
    report_df = query_breakdowns(Star.open(spark, source, built), metrics, breakdowns)
    return report_df.toDF("date_role", "month_start", *metrics)


def sales_by_supplier_geography(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return quarterly revenue, expense and units by supplier region and nation."""
    return query_metrics(
        Star.open(spark, source, built),
        [
            "total_supplier_gross_revenue",
            "total_supplier_revenue",
            "total_expense",
            "total_items_sold",
        ],
        {
            "order_quarter": "metric_time__quarter",
            "supplier_region": "supplier__supplier_region",
            "supplier_nation": "supplier__supplier_nation",
        },
    )


def trade_between_regions(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return units and sales by order status, customer region and supplier region."""
    return query_metrics(
        Star.open(spark, source, built),
        ["total_items_sold", "total_gross_sales", "average_gross_sales"],
        {
            "order_status_label": "customer_order__order_status_label",
            "customer_region": "customer__region",
            "supplier_region": "supplier__supplier_region",
        },
    )


def profit_by_market_segment(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return order and item metrics, and the profit derived from both, by month and segment."""
    return query_metrics(
        Star.open(spark, source, built),
        [
            "total_revenue",
            "total_customers",
            "total_items_sold",
            "total_expense",
            "total_profit",
        ],
        {
            "order_month": "metric_time__month",
            "customer_market_segment": "customer__customer_market_segment",
        },
    )


def urgent_orders_by_week(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    regions: tuple[str, ...] = ("EUROPE", "ASIA"),
    start_date: date = REPORTING_START,
) -> DataFrame:
    """Return weekly metrics for high-priority orders from customers in the given regions."""
    return query_metrics(
        Star.open(spark, source, built),
        ORDER_METRICS,
        {"order_week": "metric_time__week"},
        where=[
            one_of("is_high_priority", True),
            one_of("customer__region", *regions),
            since("metric_time__week", start_date),
            # Redundant with the week filter, but enables predicate pushdown.
            since("metric_time__day", start_date),
        ],
    )


def sales_by_balance_segment(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return sales, expense and units by customer and supplier account balance segment."""
    return query_metrics(
        Star.open(spark, source, built),
        ["total_gross_sales", "total_expense", "total_items_sold"],
        ["customer_balance_segment", "supplier_account_balance"],
    )


def all_time_revenue(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return cumulative revenue up to and including each calendar day."""
    return query_metrics(
        Star.open(spark, source, built), ["cumulative_revenue_total"], DAILY_DIMENSIONS
    )


def trailing_revenue_by_nation(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    start_date: date = REPORTING_START,
) -> DataFrame:
    """Return trailing twelve-month revenue by customer nation for each day from ``start_date``."""
    return query_metrics(
        Star.open(spark, source, built),
        ["cumulative_revenue_ttm"],
        DAILY_DIMENSIONS | {"nation": "customer__nation"},
        where=[since("metric_time", start_date)],
    )


def weekly_customers(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return each day's exact distinct count of ordering customers over the trailing seven days."""
    return query_metrics(
        Star.open(spark, source, built), ["weekly_customers"], DAILY_DIMENSIONS
    )


def monthly_customers(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return each day's exact distinct count of ordering customers over the trailing month."""
    return query_metrics(
        Star.open(spark, source, built), ["monthly_customers"], DAILY_DIMENSIONS
    )


def cumulative_metrics_by_period(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Return the cumulative metrics as of the start of each week, month, quarter and year."""
    star = Star.open(spark, source, built)

    def query_daily_metric(metric: str) -> DataFrame:
        return query_metrics(star, [metric], DAILY_DIMENSIONS).selectExpr(
            f"'{metric}' AS metric",
            "date_day",
            f"CAST({metric} AS {GROSS_TOTAL_TYPE}) AS metric_value",
        )

    with star.computed_once(
        fct_orders=("order_date", "customer_key", "gross_item_sales_amount")
    ):
        daily_df = materialize_small_result(
            union_all(map(query_daily_metric, CUMULATIVE_METRICS))
        )
    exploded_df = daily_df.select("*", explode_periods(col("date_day")))
    return first_of_period(
        exploded_df, ["metric", "grain", "period_start"], "metric_value"
    )
