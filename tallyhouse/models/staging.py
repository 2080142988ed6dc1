"""Staging views: all source rows, with descriptive column names and codes mapped to labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions import codes
from tallyhouse.functions.keys import surrogate_key


def _select_staged_columns(
    df: DataFrame, columns: Mapping[str, str | Column]
) -> DataFrame:
    """Select columns from a mapping of output name to source column name or expression."""
    computed = {
        name: value for name, value in columns.items() if isinstance(value, Column)
    }
    exprs = (
        name if name in computed else f"{raw} AS {name}"
        for name, raw in columns.items()
    )
    return (df.withColumns(computed) if computed else df).selectExpr(*exprs)


def regions(raw_region: DataFrame) -> DataFrame:
    """Stage sales regions."""
    return _select_staged_columns(
        raw_region,
        {"region_key": "r_regionkey", "name": "r_name", "comment": "r_comment"},
    )


def nations(raw_nation: DataFrame) -> DataFrame:
    """Stage nations with their region keys."""
    return _select_staged_columns(
        raw_nation,
        {
            "nation_key": "n_nationkey",
            "name": "n_name",
            "region_key": "n_regionkey",
            "comment": "n_comment",
        },
    )


def customers(raw_customer: DataFrame) -> DataFrame:
    """Stage customers."""
    return _select_staged_columns(
        raw_customer,
        {
            "customer_key": "c_custkey",
            "name": "c_name",
            "address": "c_address",
            "nation_key": "c_nationkey",
            "phone_number": "c_phone",
            "account_balance": "c_acctbal",
            "market_segment": "c_mktsegment",
            "comment": "c_comment",
        },
    )


def suppliers(raw_supplier: DataFrame) -> DataFrame:
    """Stage suppliers."""
    return _select_staged_columns(
        raw_supplier,
        {
            "supplier_key": "s_suppkey",
            "supplier_name": "s_name",
            "supplier_address": "s_address",
            "nation_key": "s_nationkey",
            "phone_number": "s_phone",
            "account_balance": "s_acctbal",
            "comment": "s_comment",
        },
    )


def parts(raw_part: DataFrame) -> DataFrame:
    """Stage parts. ``retail_price`` is the list price per unit."""
    return _select_staged_columns(
        raw_part,
        {
            "part_key": "p_partkey",
            "name": "p_name",
            "manufacturer": "p_mfgr",
            "brand": "p_brand",
            "type": "p_type",
            "size": "p_size",
            "container": "p_container",
            "retail_price": "p_retailprice",
            "comment": "p_comment",
        },
    )


def part_suppliers(raw_partsupp: DataFrame) -> DataFrame:
    """Stage offers: the available quantity and unit cost per part and supplier."""
    return _select_staged_columns(
        raw_partsupp,
        {
            "part_supplier_key": surrogate_key("ps_partkey", "ps_suppkey"),
            "part_key": "ps_partkey",
            "supplier_key": "ps_suppkey",
            "available_quantity": "ps_availqty",
            "cost": "ps_supplycost",
            "comment": "ps_comment",
        },
    )


def orders(raw_orders: DataFrame) -> DataFrame:
    """Stage order headers. ``total_price`` is the source's total, after discount and tax."""
    priority = col("o_orderpriority")
    return _select_staged_columns(
        raw_orders,
        {
            "order_key": "o_orderkey",
            "customer_key": "o_custkey",
            "status_code": "o_orderstatus",
            "status_label": codes.order_status_label(col("o_orderstatus")),
            "total_price": "o_totalprice",
            "order_date": "o_orderdate",
            "order_time": "o_ordertime",
            "priority_code": "o_orderpriority",
            "priority_label": codes.order_priority_label(priority),
            "is_high_priority": codes.is_high_priority(priority),
            "clerk_name": "o_clerk",
            "ship_priority": "o_shippriority",
            "comment": "o_comment",
        },
    )


def line_items(raw_lineitem: DataFrame) -> DataFrame:
    """Stage line items. ``extended_price`` covers all units; discount and tax are fractions."""
    return_flag = col("l_returnflag")
    return _select_staged_columns(
        raw_lineitem,
        {
            "order_item_key": surrogate_key("l_orderkey", "l_linenumber"),
            "order_key": "l_orderkey",
            "part_key": "l_partkey",
            "supplier_key": "l_suppkey",
            "line_number": "l_linenumber",
            "quantity": "l_quantity",
            "extended_price": "l_extendedprice",
            "discount_percentage": "l_discount",
            "tax_rate": "l_tax",
            "return_flag": codes.return_flag_label(return_flag),
            "is_return": codes.is_return(return_flag),
            "status_code": codes.line_status_label(col("l_linestatus")),
            "ship_date": "l_shipdate",
            "commit_date": "l_commitdate",
            "receipt_date": "l_receiptdate",
            "ship_instructions": "l_shipinstruct",
            "ship_mode": "l_shipmode",
            "comment": "l_comment",
        },
    )
