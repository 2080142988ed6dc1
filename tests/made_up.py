"""Synthetic source tables for tests: a minimal clean dataset and randomly generated dirty ones."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.schemas import CHANGE_LOGS, RAW_SCHEMAS
from tallyhouse.timeline import get_load_time

Rows = list[dict[str, object]]

_ROW_COUNTS = {
    "raw_region": 7,
    "raw_nation": 10,
    "raw_customer": 30,
    "raw_supplier": 10,
    "raw_part": 12,
    "raw_partsupp": 50,
    "raw_orders": 120,
    "raw_lineitem": 400,
}
_CHANGE_COUNTS = {"raw_orders": 200, "raw_lineitem": 150, "raw_partsupp": 60}

# Keep key cardinality low so that duplicate keys and orphan rows are both common.
_CHOICES = {
    "regionkey": range(4),
    "nationkey": range(6),
    "custkey": range(20),
    "suppkey": range(6),
    "partkey": range(8),
    "orderkey": range(2**33, 2**33 + 110),
    "linenumber": range(1, 5),
    "quantity": (-3, 0, 1, 3, 4, 7, 48),
    "availqty": (-1, 0, 99, 100, 499, 500),
    "r_name": ("EUROPE", "ASIA", "asia", "AMERICA"),
    "orderstatus": ("O", "O", "F", "P", "o", "F "),
    "orderpriority": (
        "1-URGENT",
        "2-HIGH",
        "3-MEDIUM",
        "4-NOT SPECIFIED",
        "5-LOW",
        "2-high",
    ),
    "returnflag": ("A", "R", "N", "a", ""),
    "linestatus": ("P", "F", "O", "X"),
    "discount": tuple(map(Decimal, ("0", "0.05", "0.15", "-0.05", "1", "5"))),
    "tax": tuple(map(Decimal, ("0", "0.07", "0.19"))),
    "acctbal": tuple(map(Decimal, ("-0.01", "0", "2500", "4999.99", "7500", "15000"))),
    "totalprice": tuple(map(Decimal, ("-5", "0.50", "200000", "999999", "1000000"))),
}
# Synthetic strings covering oversized, padded, quoted and multi-byte values.
_TEXTS = (
    "",
    "one",
    "One ",
    'a "b"\t\\\n',
    "\N{GRINNING FACE}" * 10,
    "é" * 13,
    "x" * 60,
)
# Boundary dates for months, the calendar, the backfill range and the extract.
_EDGE_DAYS = (
    date(2019, 12, 31),
    date(2020, 11, 19),
    date(2023, 1, 31),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2025, 8, 31),
    date(2025, 11, 18),
)
_LATER_DAYS = (date(2025, 11, 21), date(2025, 11, 30), date(2025, 12, 19))
# New York DST transitions: one nonexistent local time and one ambiguous local time.
_EDGE_TIMES = (datetime(2024, 3, 10, 2, 30), datetime(2025, 11, 2, 1, 30))
_TIME_SHIFTS = (
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=1),
    timedelta(hours=24),
)


def generate_dirty_tables(seed: int) -> dict[str, Rows]:
    """Generate all 11 tables with nulls, duplicate rows and keys, orphans and boundary values."""
    rng = Random(seed)
    tables = {
        table: _add_duplicates(
            rng, [_generate_row(rng, table, _EDGE_DAYS) for _ in range(row_count)]
        )
        for table, row_count in _ROW_COUNTS.items()
    }
    for table, row_count in _CHANGE_COUNTS.items():
        changes = [
            _generate_change(rng, table, change_id) for change_id in range(row_count)
        ]
        tables[CHANGE_LOGS[table].name] = _add_duplicates(rng, changes)
    return tables


def _add_duplicates(rng: Random, rows: Rows) -> Rows:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_row(
    rng: Random, table: str, dates: tuple, required_columns: tuple = ()
) -> dict[str, object]:
    return {
        column: _generate_value(rng, column, dtype, dates)
        for column, dtype in RAW_SCHEMAS[table].items()
        if column in ("loaded_at", *required_columns) or rng.random() > 0.08
    }


def _generate_value(rng: Random, column: str, dtype: str, dates: tuple) -> object:
    for suffix, choices in _CHOICES.items():
        if column.endswith(suffix):
            return rng.choice(choices)
    if dtype == "date":
        return rng.choice(dates) + timedelta(days=rng.randint(-2, 2))
    if dtype == "timestamp_ntz":
        return rng.choice(_EDGE_TIMES) + rng.choice(_TIME_SHIFTS)
    if dtype == "string":
        return rng.choice(_TEXTS)
    number = rng.randint(-1_000, 20_000)
    return number if dtype == "bigint" else Decimal(number) / 100


def _generate_change(rng: Random, table: str, change_id: int) -> dict[str, object]:
    key = CHANGE_LOGS[table].key
    load_no = rng.randint(1, 3)
    op = rng.choice("IUUDd")
    row = _generate_row(rng, table, _EDGE_DAYS[-3:] + _LATER_DAYS[:load_no], key)
    if op == "D":
        row = {column: row[column] for column in key}
    loaded_at = get_load_time(load_no) - timedelta(hours=rng.randint(0, 100))
    return row | {
        "change_id": change_id,
        "load_no": load_no,
        "op": op,
        "loaded_at": loaded_at,
    }


def order(key: int | None, day: date | None, **others: object) -> dict[str, object]:
    defaults = {"o_custkey": 1, "o_orderstatus": "O", "o_totalprice": Decimal(100)}
    return {"o_orderkey": key, "o_orderdate": day} | defaults | others


def line(
    order_key: int, number: int = 1, price: int = 100, **others: object
) -> dict[str, object]:
    return {
        "l_orderkey": order_key,
        "l_linenumber": number,
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_quantity": 2,
        "l_extendedprice": Decimal(price),
        "l_discount": Decimal(0),
        "l_tax": Decimal(0),
        "l_returnflag": "A",
        "l_linestatus": "F",
    } | others


def offer(part_key: int, supplier_key: int, cost: int = 5) -> dict[str, object]:
    return {
        "ps_partkey": part_key,
        "ps_suppkey": supplier_key,
        "ps_supplycost": Decimal(cost),
    }


def generate_clean_tables(**overrides: Rows) -> dict[str, Rows]:
    """Generate tables that pass every declared data quality check unless overridden."""
    return {
        "raw_region": [{"r_regionkey": 1, "r_name": "EUROPE"}],
        "raw_nation": [{"n_nationkey": 1, "n_name": "NORWAY", "n_regionkey": 1}],
        "raw_customer": [{"c_custkey": key, "c_nationkey": 1} for key in (1, 2)],
        "raw_supplier": [{"s_suppkey": key, "s_nationkey": 1} for key in (1, 2)],
        "raw_part": [{"p_partkey": key} for key in (1, 2)],
        "raw_partsupp": [offer(1, 1)],
        "raw_orders": [order(1, date(2025, 1, 1)), order(2, date(2025, 2, 1))],
        "raw_lineitem": [line(1), line(2)],
    } | overrides
