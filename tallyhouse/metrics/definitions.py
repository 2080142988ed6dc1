"""Metric and dimension definitions. Adding one only requires a new entry in this module."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import sub

from pyspark.sql import Column

from tallyhouse.functions.bands import (
    customer_balance_segment,
    supplier_balance_segment,
)
from tallyhouse.functions.dates import DATE_GRAINS, GRAINS
from tallyhouse.functions.money import GROSS_TOTAL_TYPE, NET_TOTAL_TYPE, ratio
from tallyhouse.operators.rolling import ALL_TIME, TrailingWindow

ORDERS = "fct_orders"
ITEMS = "fct_order_items"


@dataclass(frozen=True)
class Measure:
    """A sum or distinct count of a SQL expression over a fact table."""

    fact: str
    expression: str
    data_type: str = "bigint"
    distinct: bool = False


@dataclass(frozen=True)
class CumulativeMetric:
    """A measure aggregated over a trailing window ending on each calendar day.

    At grains coarser than a day, each period reports its first available daily value.
    """

    measure: Measure
    window: TrailingWindow


@dataclass(frozen=True)
class DerivedMetric:
    """A formula applied to measures after aggregation."""

    formula: Callable[..., Column]
    measures: tuple[Measure, ...]


_REVENUE = Measure(ORDERS, "gross_item_sales_amount", GROSS_TOTAL_TYPE)
_CUSTOMERS = Measure(ORDERS, "customer_key", distinct=True)
_GROSS_SALES = Measure(ITEMS, "gross_item_sales_amount", GROSS_TOTAL_TYPE)
_PRICED_ITEMS = Measure(ITEMS, "int(gross_item_sales_amount IS NOT NULL)")
_UNITS = Measure(ITEMS, "quantity")
# Expense sums the unit cost of each line item, regardless of quantity.
_EXPENSE = Measure(ITEMS, "supplier_cost", GROSS_TOTAL_TYPE)

METRICS: dict[str, Measure | CumulativeMetric | DerivedMetric] = {
    "total_revenue": _REVENUE,
    "total_customers": _CUSTOMERS,
    "average_revenue_per_customer": DerivedMetric(ratio, (_REVENUE, _CUSTOMERS)),
    "total_expense": _EXPENSE,
    "total_supplier_revenue": Measure(ITEMS, "net_item_sales_amount", NET_TOTAL_TYPE),
    "total_supplier_gross_revenue": _GROSS_SALES,
    "total_items_sold": _UNITS,
    "total_gross_sales": _GROSS_SALES,
    "average_gross_sales": DerivedMetric(ratio, (_GROSS_SALES, _PRICED_ITEMS)),
    "average_items_per_sale": DerivedMetric(ratio, (_UNITS, _GROSS_SALES)),
    "total_profit": DerivedMetric(sub, (_REVENUE, _EXPENSE)),
    "cumulative_revenue_total": CumulativeMetric(_REVENUE, ALL_TIME),
    "cumulative_revenue_ttm": CumulativeMetric(_REVENUE, TrailingWindow(months=12)),
    "weekly_customers": CumulativeMetric(_CUSTOMERS, TrailingWindow(days=7)),
    "monthly_customers": CumulativeMetric(_CUSTOMERS, TrailingWindow(months=1)),
}


@dataclass(frozen=True)
class Dimension:
    """A column to group or filter by, with an optional bucketing rule or supported time grains."""

    column: str
    rule: Callable[[Column], Column] | None = None
    grains: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """A business entity: its model (one row per instance), primary key and dimensions."""

    model: str
    key: str
    dimensions: dict[str, Dimension]


# The time dimension shared by all metrics.
METRIC_TIME = "metric_time"
_ORDER_DATE = Dimension("order_date", grains=DATE_GRAINS)

ENTITIES = {
    "order_item": Entity(
        ITEMS,
        "order_item_key",
        {
            METRIC_TIME: _ORDER_DATE,
            "order_date": _ORDER_DATE,
            "ship_date": Dimension("ship_date", grains=DATE_GRAINS),
            "commit_date": Dimension("commit_date", grains=DATE_GRAINS),
            "receipt_date": Dimension("receipt_date", grains=DATE_GRAINS),
            "order_item": Dimension("order_item_key"),
            "customer_order": Dimension("order_key"),
            "customer": Dimension("customer_key"),
            "supplier": Dimension("supplier_key"),
        },
    ),
    "customer_order": Entity(
        ORDERS,
        "order_key",
        {
            METRIC_TIME: _ORDER_DATE,
            "order_date": _ORDER_DATE,
            "order_time": Dimension("order_time", grains=GRAINS),
            "order_status_code": Dimension("status_code"),
            "order_status_label": Dimension("status_label"),
            "order_priority_code": Dimension("priority_code"),
            "order_priority_label": Dimension("priority_label"),
            "is_high_priority": Dimension("is_high_priority"),
            "clerk_on_order": Dimension("clerk_name"),
            "customer_order": Dimension("order_key"),
            "customer": Dimension("customer_key"),
        },
    ),
    "customer": Entity(
        "dim_customers",
        "customer_key",
        {
            "region": Dimension("region"),
            "nation": Dimension("nation"),
            "customer_market_segment": Dimension("market_segment"),
            "customer_balance_segment": Dimension(
                "account_balance", customer_balance_segment
            ),
        },
    ),
    "supplier": Entity(
        "dim_suppliers",
        "supplier_key",
        {
            "supplier_region": Dimension("region"),
            "supplier_nation": Dimension("nation"),
            "supplier_account_balance": Dimension(
                "account_balance", supplier_balance_segment
            ),
        },
    ),
}

# Entities each fact table can join to, starting with its primary entity. An order has many
# suppliers, so grouping orders by supplier would fan out and count them multiple times.
JOINABLE_ENTITIES = {
    ORDERS: ("customer_order", "customer"),
    ITEMS: ("order_item", "customer_order", "customer", "supplier"),
}
