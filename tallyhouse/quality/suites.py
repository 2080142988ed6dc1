"""Data quality check suites for each warehouse layer."""

from tallyhouse.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    AggregatesEqual,
    Between,
    Check,
    LatestPeriod,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
)

# The regions that the business sells to.
SALES_REGIONS = ("AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA")
# Business alert thresholds: supplier concentration and the latest month's return rate.
MAX_ORDERS_PER_SUPPLIER = 650
MAX_RETURN_RATE = 0.5


def _primary_key_checks(
    table: str, column: str, severity: str = ERROR
) -> tuple[Check, Check]:
    return Unique(table, column, severity=severity), NotNull(
        table, column, severity=severity
    )


SOURCE_CHECKS = (
    *_primary_key_checks("raw_region", "r_regionkey", WARN),
    *_primary_key_checks("raw_nation", "n_nationkey", WARN),
    *_primary_key_checks("raw_customer", "c_custkey", WARN),
    *_primary_key_checks("raw_supplier", "s_suppkey", WARN),
    *_primary_key_checks("raw_part", "p_partkey", WARN),
    *_primary_key_checks("raw_orders", "o_orderkey"),
    Relationship("raw_nation", "n_regionkey", "raw_region", "r_regionkey"),
    Relationship("raw_supplier", "s_nationkey", "raw_nation", "n_nationkey"),
    Relationship("raw_partsupp", "ps_partkey", "raw_part", "p_partkey"),
    Relationship("raw_partsupp", "ps_suppkey", "raw_supplier", "s_suppkey"),
    Relationship("raw_orders", "o_custkey", "raw_customer", "c_custkey"),
    Relationship("raw_lineitem", "l_orderkey", "raw_orders", "o_orderkey"),
    Relationship("raw_lineitem", "l_partkey", "raw_part", "p_partkey"),
    Relationship("raw_lineitem", "l_suppkey", "raw_supplier", "s_suppkey"),
    AcceptedValues("raw_lineitem", "l_linestatus", ("P", "F", "O")),
    AcceptedValues("raw_lineitem", "l_returnflag", ("R", "A"), severity=WARN),
)

STAGING_CHECKS = (
    *_primary_key_checks("stg_regions", "region_key"),
    *_primary_key_checks("stg_nations", "nation_key"),
    *_primary_key_checks("stg_customers", "customer_key"),
    *_primary_key_checks("stg_suppliers", "supplier_key"),
    *_primary_key_checks("stg_parts", "part_key"),
    *_primary_key_checks("stg_part_suppliers", "part_supplier_key"),
    *_primary_key_checks("stg_orders", "order_key"),
    *_primary_key_checks("stg_line_items", "order_item_key"),
    NonNegative("stg_suppliers", "account_balance", severity=WARN),
    NonNegative("stg_orders", "total_price"),
    AcceptedValues(
        "stg_line_items", "return_flag", ("returned", "accepted"), severity=WARN
    ),
    AcceptedValues("stg_line_items", "status_code", ("returned", "billed", "shipped")),
)

FACT_RECONCILIATION_CHECK = AggregatesEqual(
    "fct_order_items", "net_item_sales_amount", "fct_orders", ("order_key",)
)

CORE_CHECKS = (
    *_primary_key_checks("int_order_items", "order_item_key"),
    *_primary_key_checks("int_customer_flags", "customer_key"),
    Unique("int_customer_tier", "customer_key"),
    *_primary_key_checks("int_part_suppliers_v1", "part_supplier_key"),
    *_primary_key_checks("int_part_suppliers_v2", "part_supplier_key"),
    *_primary_key_checks("dim_customers", "customer_key"),
    AcceptedValues("dim_customers", "region", SALES_REGIONS, severity=WARN),
    *_primary_key_checks("dim_suppliers", "supplier_key"),
    *_primary_key_checks("dim_parts", "part_key"),
    *_primary_key_checks("fct_orders", "order_key"),
    Relationship("fct_orders", "customer_key", "dim_customers", "customer_key"),
    *_primary_key_checks("fct_order_items", "order_item_key"),
    NotNull("fct_order_items", "nation_key"),
    FACT_RECONCILIATION_CHECK,
)

RETURN_RATE_CHECK = LatestPeriod(
    "fct_agg_returned_orders_by_month", "return_rate", "order_month", MAX_RETURN_RATE
)

AGGREGATE_CHECKS = (
    *_primary_key_checks("fct_agg_monthly_gross_revenue", "order_month"),
    Between("fct_agg_monthly_gross_revenue", "gross_revenue", min_value=0),
    *_primary_key_checks("fct_agg_returned_orders_by_month", "order_month"),
    Between("fct_agg_returned_orders_by_month", "returned_orders", min_value=0),
    RETURN_RATE_CHECK,
    *_primary_key_checks("fct_agg_customer_orders", "customer_key"),
    Between("fct_agg_customer_orders", "total_orders", min_value=0),
    *_primary_key_checks("fct_agg_supplier_orders", "supplier_key"),
    Between("fct_agg_supplier_orders", "total_orders", min_value=0),
    Between(
        "fct_agg_supplier_orders",
        "total_orders",
        max_value=MAX_ORDERS_PER_SUPPLIER,
        store_failures=True,
    ),
)

SUITES = {
    "source": SOURCE_CHECKS,
    "staging": STAGING_CHECKS,
    "core": CORE_CHECKS,
    "aggregate": AGGREGATE_CHECKS,
}
ALL_CHECKS = tuple(check for suite in SUITES.values() for check in suite)
