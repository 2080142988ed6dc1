"""Schemas for the eight raw tables and the three change logs."""

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(12,2)"

RAW_SCHEMAS = {
    "raw_region": {
        "r_regionkey": "bigint",
        "r_name": "string",
        "r_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_nation": {
        "n_nationkey": "bigint",
        "n_name": "string",
        "n_regionkey": "bigint",
        "n_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "bigint",
        "c_phone": "string",
        "c_acctbal": AMOUNT_TYPE,
        "c_mktsegment": "string",
        "c_comment": "string",
    },
    "raw_supplier": {
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_address": "string",
        "s_nationkey": "bigint",
        "s_phone": "string",
        "s_acctbal": AMOUNT_TYPE,
        "s_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_part": {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_mfgr": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "bigint",
        "p_container": "string",
        "p_retailprice": AMOUNT_TYPE,
        "p_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_partsupp": {
        "ps_partkey": "bigint",
        "ps_suppkey": "bigint",
        "ps_availqty": "bigint",
        "ps_supplycost": AMOUNT_TYPE,
        "ps_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": AMOUNT_TYPE,
        "o_orderdate": "date",
        "o_ordertime": "timestamp_ntz",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "bigint",
        "o_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    "raw_lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "bigint",
        "l_quantity": "bigint",
        "l_extendedprice": AMOUNT_TYPE,
        "l_discount": AMOUNT_TYPE,
        "l_tax": AMOUNT_TYPE,
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
}


@dataclass(frozen=True)
class ChangeLog:
    """The CDC table name and merge key columns for a raw table."""

    name: str
    key: tuple[str, ...]


CHANGE_LOGS = {
    "raw_orders": ChangeLog("orders_changes", ("o_orderkey",)),
    "raw_lineitem": ChangeLog("lineitem_changes", ("l_orderkey", "l_linenumber")),
    "raw_partsupp": ChangeLog("partsupp_changes", ("ps_partkey", "ps_suppkey")),
}

# CDC metadata columns that precede the raw table's columns in a change log.
CHANGE_COLUMNS = {"change_id": "bigint", "load_no": "int", "op": "string"}

SCHEMAS = RAW_SCHEMAS | {
    log.name: CHANGE_COLUMNS | RAW_SCHEMAS[table] for table, log in CHANGE_LOGS.items()
}
