"""Audit the order lines that inner joins drop from the order items fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.models.star import Star
from tallyhouse.operators.joins import mark_matches
from tallyhouse.quality.checks import TableProvider
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.warehouse import Warehouse

QUARANTINE_TABLE = "dropped_lines"

# Parents a line must match to appear in the fact table: flag column -> (parent table, join keys).
_REQUIRED_PARENTS = {
    "has_order": ("raw_orders", {"l_orderkey": "o_orderkey"}),
    "is_offered": (
        "int_part_suppliers_v2",
        {"l_partkey": "part_key", "l_suppkey": "supplier_key"},
    ),
}


def _find_unmatched_keys(
    lines_df: DataFrame, parent_df: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Return the distinct non-null line keys missing from the parent, using its column names."""
    line_keys_df = lines_df.selectExpr(
        *(f"{line_col} AS {parent_col}" for line_col, parent_col in join_keys.items())
    )
    parent_keys_df = parent_df.select(*line_keys_df.columns).distinct()
    return (
        line_keys_df.dropna()
        .distinct()
        .join(parent_keys_df, line_keys_df.columns, "left_anti")
    )


def dropped_lines(tables: TableProvider, scratch: Scratch | None = None) -> DataFrame:
    """Return the full raw lines missing from the fact table, with the first applicable ``reason``.

    Keys with no order or part-supplier match are computed from the key columns alone and
    materialized. As long as they are few, matching lines against them avoids shuffling full rows.
    Only dropped lines go through two further lookups, which identify a missing part or supplier.
    """
    df = lines_df = tables["raw_lineitem"]
    scratch = scratch or Scratch(lines_df.sparkSession)
    for flag_col, (parent, join_keys) in _REQUIRED_PARENTS.items():
        unmatched_keys_df = scratch.save(
            _find_unmatched_keys(lines_df, tables[parent], join_keys)
        )
        has_match = " AND ".join(
            ["NOT is_unmatched", *(f"{key} IS NOT NULL" for key in join_keys)]
        )
        flagged_df = mark_matches(df, unmatched_keys_df, join_keys, "is_unmatched")
        df = flagged_df.selectExpr(*df.columns, f"{has_match} AS {flag_col}")
    df = df.where("NOT (has_order AND is_offered)")
    df = mark_matches(df, tables["raw_part"], {"l_partkey": "p_partkey"}, "has_product")
    df = mark_matches(
        df, tables["raw_supplier"], {"l_suppkey": "s_suppkey"}, "has_supplier"
    )
    reason = (
        when(~col("has_order"), "no_order")
        .when(~col("has_product"), "no_product")
        .when(~col("has_supplier"), "no_supplier")
        .otherwise("no_offer")
    )
    return df.withColumn("reason", reason).selectExpr(*lines_df.columns, "reason")


def audit_dropped_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the dropped lines and return their keys and reasons."""
    with Scratch(spark) as scratch:
        dropped_df = dropped_lines(Star.open(spark, source), scratch)
        quarantined_df = Warehouse(spark, target).replace(QUARANTINE_TABLE, dropped_df)
    return quarantined_df.selectExpr(
        "l_orderkey AS order_key",
        "l_linenumber AS line_number",
        "l_partkey AS part_key",
        "l_suppkey AS supplier_key",
        "l_extendedprice AS extended_price",
        "reason",
    )
