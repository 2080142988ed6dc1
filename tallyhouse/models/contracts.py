"""Schema contracts for six published tables.

Column names and types are validated before publishing. A ``varchar(n)`` is stored as a plain string
to avoid truncation; ``tallyhouse.quality.text_limits`` reports values that exceed the limit.
"""

import re

from pyspark.sql import DataFrame

from tallyhouse.operators.schemas import require_schema

_PART_SUPPLIERS_V1_CONTRACT = {
    "part_supplier_key": "varchar(32)",
    "part_key": "bigint",
    "part_name": "varchar(55)",
    "manufacturer": "varchar(25)",
    "brand": "varchar(10)",
    "part_type": "varchar(25)",
    "part_size": "bigint",
    "container": "varchar(10)",
    "retail_price": "decimal(12,2)",
    "supplier_key": "bigint",
    "supplier_name": "varchar(25)",
    "supplier_address": "varchar(40)",
    "phone_number": "varchar(15)",
    "account_balance": "decimal(12,2)",
    "nation_key": "bigint",
    "available_quantity": "bigint",
    "cost": "decimal(12,2)",
}

CONTRACTS = {
    "int_part_suppliers_v1": _PART_SUPPLIERS_V1_CONTRACT,
    "int_part_suppliers_v2": {
        **{
            column: dtype
            for column, dtype in _PART_SUPPLIERS_V1_CONTRACT.items()
            if column != "container"
        },
        "total_inventory_value": "decimal(38,2)",
        "supply_margin": "decimal(13,2)",
        "stock_status": "varchar(12)",
    },
    "dim_customers": {
        "customer_key": "bigint",
        "name": "varchar(25)",
        "address": "varchar(40)",
        "nation": "varchar(25)",
        "region": "varchar(25)",
        "phone_number": "varchar(15)",
        "account_balance": "decimal(12,2)",
        "market_segment": "varchar(10)",
        "lifetime_value": "decimal(24,2)",
        "tier_name": "string",
        "is_high_value": "varchar(1)",
        "is_mid_value": "varchar(1)",
        "is_low_value": "varchar(1)",
    },
    "dim_suppliers": {
        "supplier_key": "bigint",
        "supplier_name": "varchar(25)",
        "supplier_address": "varchar(40)",
        "nation": "varchar(25)",
        "region": "varchar(25)",
        "phone_number": "varchar(15)",
        "account_balance": "decimal(12,2)",
    },
    "fct_orders": {
        "order_key": "bigint",
        "order_date": "date",
        "order_time": "timestamp_ntz",
        "customer_key": "bigint",
        "status_code": "varchar(1)",
        "status_label": "varchar(9)",
        "priority_code": "varchar(15)",
        "priority_label": "string",
        "is_high_priority": "boolean",
        "clerk_name": "varchar(15)",
        "ship_priority": "bigint",
        "order_count": "int",
        "return_count": "bigint",
        "gross_item_sales_amount": "decimal(24,2)",
        "item_discount_amount": "decimal(28,3)",
        "item_tax_amount": "decimal(28,3)",
        "net_item_sales_amount": "decimal(28,3)",
    },
    "fct_order_items": {
        "order_item_key": "varchar(32)",
        "order_key": "bigint",
        "order_date": "date",
        "customer_key": "bigint",
        "part_key": "bigint",
        "supplier_key": "bigint",
        "order_item_status_code": "string",
        "is_return": "boolean",
        "line_number": "bigint",
        "ship_date": "date",
        "commit_date": "date",
        "receipt_date": "date",
        "ship_mode": "varchar(10)",
        "supplier_cost": "decimal(12,2)",
        "base_price": "decimal(16,3)",
        "discount_percentage": "decimal(12,2)",
        "discounted_price": "decimal(16,3)",
        "tax_rate": "decimal(12,2)",
        "nation_key": "bigint",
        "order_item_count": "int",
        "quantity": "bigint",
        "gross_item_sales_amount": "decimal(12,2)",
        "item_discount_amount": "decimal(16,3)",
        "item_tax_amount": "decimal(16,3)",
        "net_item_sales_amount": "decimal(16,3)",
        "discounted_item_sales_amount": "decimal(16,3)",
    },
}

_VARCHAR_RE = re.compile(r"varchar\((\d+)\)")


def get_varchar_limits(model: str) -> dict[str, int]:
    """Return the maximum length, in code points, of each varchar column in a model's contract."""
    matches = {
        column: _VARCHAR_RE.fullmatch(dtype)
        for column, dtype in CONTRACTS[model].items()
    }
    return {column: int(match[1]) for column, match in matches.items() if match}


def validate_contract(model: str, df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` if it violates the model's contract."""
    if model in CONTRACTS:
        expected_schema = CONTRACTS[model] | dict.fromkeys(
            get_varchar_limits(model), "string"
        )
        require_schema(model, expected_schema, dict(df.dtypes))
    return df
