"""Surrogate keys and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, md5

# Substituted for nulls so that (1, null) and (null, 1) get different keys.
NULL_PLACEHOLDER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns, cast to string and joined by ``-``. Never null."""
    placeholder = lit(NULL_PLACEHOLDER)
    parts = [coalesce(col(column).cast("string"), placeholder) for column in columns]
    return md5(concat_ws("-", *parts))


def order_item_key() -> Column:
    """Return the surrogate key of an order line."""
    return surrogate_key("order_key", "line_number")


def part_supplier_key() -> Column:
    """Return the surrogate key of an offer (one product from one supplier)."""
    return surrogate_key("part_key", "supplier_key")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit row hashes for detecting duplicates without storing long strings."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return [
        expr(f"xxhash64({seed}, {hash_inputs}) AS digest_{seed}") for seed in (1, 2)
    ]
