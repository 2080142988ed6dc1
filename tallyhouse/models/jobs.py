"""Jobs that build a single model directly from the sources.

Staging models are published as views. Dimensions, facts and the customer summary overwrite their
table in the ``target`` warehouse and are read back from it. Other models are returned as lazy
DataFrames. To build all models with each input computed once, use ``tallyhouse.plans.build``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.star import Star, warn_if_deprecated
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.warehouse import Warehouse, publish_view

# The key, name, parent key and amount columns of each master data view.
_MASTER_DATA_COLUMNS = {
    "stg_customers": ("customer_key", "name", "nation_key", "account_balance"),
    "stg_suppliers": ("supplier_key", "supplier_name", "nation_key", "account_balance"),
    "stg_parts": ("part_key", "name", "NULL", "retail_price"),
    "stg_nations": ("nation_key", "name", "region_key", "NULL"),
    "stg_regions": ("region_key", "name", "NULL", "NULL"),
}


def _publish_model_view(spark: SparkSession, source: str, model: str) -> DataFrame:
    return publish_view(model, Star.open(spark, source)[model])


def _publish_model_table(
    spark: SparkSession, source: str, target: str | None, model: str
) -> DataFrame:
    table = Warehouse(spark, target).table(model)
    Star.open(spark, source).store(model, table)
    return table.read()


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the customer staging view with descriptive column names."""
    return _publish_model_view(spark, source, "stg_customers")


def stg_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the supplier staging view with descriptive column names."""
    return _publish_model_view(spark, source, "stg_suppliers")


def stg_parts(spark: SparkSession, source: str) -> DataFrame:
    """Publish the product staging view with descriptive column names."""
    return _publish_model_view(spark, source, "stg_parts")


def stg_part_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the offer staging view with a surrogate key derived from product and supplier."""
    return _publish_model_view(spark, source, "stg_part_suppliers")


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Publish the order staging view with status and priority labels."""
    return _publish_model_view(spark, source, "stg_orders")


def stg_line_items(spark: SparkSession, source: str) -> DataFrame:
    """Publish the line item staging view with a surrogate key and decoded return/status codes."""
    return _publish_model_view(spark, source, "stg_line_items")


def publish_master_data_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish the five master data views and return their union in a common schema."""
    star = Star.open(spark, source)
    return union_all(
        publish_view(view, star[view])
        .selectExpr(f"'{view}'", *columns, "comment")
        .toDF("view_name", "entity_key", "name", "parent_key", "amount", "comment")
        for view, columns in _MASTER_DATA_COLUMNS.items()
    )


def int_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return line items of known orders with exact unit price, discount, tax and net amount."""
    return Star.open(spark, source)["int_order_items"]


def int_customer_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return high, mid and low lifetime value flags for customers with orders."""
    return Star.open(spark, source)["int_customer_flags"]


def int_customer_tier(spark: SparkSession, source: str) -> DataFrame:
    """Return the lifetime value tier of each customer with orders."""
    return Star.open(spark, source)["int_customer_tier"]


def int_part_suppliers_v1(spark: SparkSession, source: str) -> DataFrame:
    """Return the deprecated v1 offer table, which includes the ``container`` column."""
    warn_if_deprecated("int_part_suppliers_v1")
    return Star.open(spark, source)["int_part_suppliers_v1"]


def int_part_suppliers_v2(spark: SparkSession, source: str) -> DataFrame:
    """Return the current offer table, with inventory value, supply margin and stock status."""
    return Star.open(spark, source)["int_part_suppliers_v2"]


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension: geography, lifetime value, tier and value flags."""
    return _publish_model_table(spark, source, target, "dim_customers")


def dim_suppliers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the supplier dimension."""
    return _publish_model_table(spark, source, target, "dim_suppliers")


def dim_parts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the product dimension."""
    return _publish_model_table(spark, source, target, "dim_parts")


def fct_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table at line item grain."""
    return _publish_model_table(spark, source, target, "fct_order_items")


def fct_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table at order grain."""
    return _publish_model_table(spark, source, target, "fct_orders")


def fct_agg_customer_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the summary of each customer's orders, sales and returns."""
    return _publish_model_table(spark, source, target, "fct_agg_customer_orders")


def fct_agg_supplier_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return order volume, sales, cost and gross margin by supplier."""
    return Star.open(spark, source)["fct_agg_supplier_orders"]


def fct_agg_monthly_gross_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return gross revenue by order month."""
    return Star.open(spark, source)["fct_agg_monthly_gross_revenue"]


def fct_agg_returned_orders_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the returned line item count and return rate by order month, newest first."""
    return Star.open(spark, source)["fct_agg_returned_orders_by_month"]
