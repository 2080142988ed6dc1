"""Intermediate models between staging and the marts: order items, lifetime values and offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallyhouse.functions import bands, keys
from tallyhouse.functions.money import to_money
from tallyhouse.models.contracts import CONTRACTS
from tallyhouse.operators.joins import count_duplicates, allow_skew_split

ORDER_ITEM_COLUMNS = (
    "order_item_key",
    "order_key",
    "customer_key",
    "part_key",
    "supplier_key",
    "order_date",
    "order_status_code",
    "is_return",
    "line_number",
    "order_item_status_code",
    "ship_date",
    "commit_date",
    "receipt_date",
    "ship_mode",
    "extended_price",
    "quantity",
    "base_price",
    "discount_percentage",
    "discounted_price",
    "gross_item_sales_amount",
    "discounted_item_sales_amount",
    "item_discount_amount",
    "tax_rate",
    "item_tax_amount",
    "net_item_sales_amount",
)

# Offer (part-supplier) model versions. v1 is kept for consumers that need the container column.
OFFER_VERSIONS = {1: "int_part_suppliers_v1", 2: "int_part_suppliers_v2"}
LATEST_OFFER_VERSION = 2


def priced(line_items: DataFrame) -> DataFrame:
    """Add unit price, discount, tax and net amount columns to staged line items.

    Intermediate amounts are rounded to three decimal places, so gross plus discount can differ
    from the discounted amount by 0.001. Discount amounts are negative.
    """
    gross_amount = col("extended_price")
    discount_rate = col("discount_percentage")
    discount_multiplier = 1 - discount_rate
    taxable_amount = gross_amount + col("item_discount_amount")
    return (
        line_items.withColumns(
            {
                "gross_item_sales_amount": gross_amount,
                "base_price": to_money(try_divide(gross_amount, "quantity")),
                "discounted_item_sales_amount": to_money(
                    gross_amount * discount_multiplier
                ),
                "item_discount_amount": to_money(-gross_amount * discount_rate),
            }
        )
        .withColumns(
            {
                "discounted_price": to_money(col("base_price") * discount_multiplier),
                "item_tax_amount": to_money(taxable_amount * col("tax_rate")),
            }
        )
        .withColumn(
            "net_item_sales_amount", to_money(taxable_amount + col("item_tax_amount"))
        )
    )


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the staged order columns that are joined to line items."""
    return orders.selectExpr("order_key", "customer_key", "order_date", "status_code")


def join_order_headers(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join staged line items to orders to add the order's customer, date and status."""
    headers_df = select_order_headers(orders).withColumnRenamed(
        "status_code", "order_status_code"
    )
    items_df = line_items.withColumnRenamed("status_code", "order_item_status_code")
    return items_df.join(headers_df, "order_key")


def add_key_and_amounts(joined_df: DataFrame) -> DataFrame:
    """Add the surrogate key and amounts after the joins to avoid shuffling them."""
    return priced(allow_skew_split(joined_df)).withColumn(
        "order_item_key", keys.order_item_key()
    )


def repriced(items: DataFrame) -> DataFrame:
    """Recompute the surrogate key and amounts of order items without changing their values.

    This lets Spark prune those columns, over half of each row's bytes, from all upstream steps.
    """
    line_items = items.withColumn("extended_price", col("gross_item_sales_amount"))
    return priced(line_items).withColumn("order_item_key", keys.order_item_key())


def drop_pricing_columns(items: DataFrame) -> DataFrame:
    """Drop the columns that ``repriced`` recomputes."""
    return items.drop(
        "order_item_key",
        "extended_price",
        "base_price",
        "discounted_price",
        "discounted_item_sales_amount",
        "item_discount_amount",
        "item_tax_amount",
        "net_item_sales_amount",
    )


def order_items(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Inner join line items to orders and add the surrogate key and pricing columns."""
    return add_key_and_amounts(join_order_headers(line_items, orders)).selectExpr(
        *ORDER_ITEM_COLUMNS
    )


def _compute_lifetime_values(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum order ``total_price`` per known customer, weighted by the customer's duplicate count."""
    spend_df = orders.groupBy("customer_key").agg(F.sum("total_price").alias("spent"))
    key_counts_df = count_duplicates(customers.select("customer_key"))
    return spend_df.join(key_counts_df, "customer_key").selectExpr(
        "customer_key", "CAST(spent * copies AS decimal(24,2)) AS lifetime_value"
    )


def customer_flags(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag customers with orders as high, mid or low value. Null lifetime values become zero."""
    lifetime_values_df = _compute_lifetime_values(customers, orders).selectExpr(
        "customer_key", "coalesce(lifetime_value, 0) AS lifetime_value"
    )
    return lifetime_values_df.withColumns(
        bands.customer_value_flags(col("lifetime_value"))
    )


def customer_tiers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign a tier to each customer with orders, or null if all their order prices are null."""
    lifetime_values_df = _compute_lifetime_values(customers, orders)
    return lifetime_values_df.withColumn(
        "tier_name", bands.customer_tier(col("lifetime_value"))
    )


def offers(
    parts: DataFrame,
    part_suppliers: DataFrame,
    suppliers: DataFrame,
    version: int = LATEST_OFFER_VERSION,
) -> DataFrame:
    """Inner join offers to products and suppliers, and select the given version's columns."""
    if version not in OFFER_VERSIONS:
        raise ValueError(f"the offer table has no version {version}")
    products_df = parts.withColumnsRenamed(
        {"name": "part_name", "type": "part_type", "size": "part_size"}
    )
    available_quantity = col("available_quantity")
    cost = col("cost")
    return (
        allow_skew_split(
            part_suppliers.join(products_df, "part_key").join(suppliers, "supplier_key")
        )
        .withColumns(
            {
                "part_supplier_key": keys.part_supplier_key(),
                "total_inventory_value": (available_quantity * cost).cast(
                    "decimal(38,2)"
                ),
                "supply_margin": col("retail_price") - cost,
                "stock_status": bands.stock_status(available_quantity),
            }
        )
        .selectExpr(*CONTRACTS[OFFER_VERSIONS[version]])
    )
