"""Price and validate order lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, count_if, expr, when

from tallyhouse.concurrency import run_all
from tallyhouse.models import facts, staging
from tallyhouse.models.contracts import validate_contract
from tallyhouse.models.intermediate import repriced
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import (
    build_key_range_filter,
    mark_matches,
    anti_join_small_batch,
)
from tallyhouse.quality.checks import ERROR, Relationship, TableProvider
from tallyhouse.quality.suites import SOURCE_CHECKS
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Run
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    run_stream,
)

CLEAN_LINES = "clean_lines"
QUARANTINED_LINES = "quarantined_lines"
DAILY_LINE_CHECKS = "daily_line_checks"

# Maps each validated column to the flag column used to count its failures.
_FAILURE_FLAG_BY_COLUMN = {
    "l_orderkey": "unknown_orders",
    "l_partkey": "unknown_parts",
    "l_suppkey": "unknown_suppliers",
    "l_linestatus": "bad_statuses",
    "l_returnflag": "flag_warnings",
}
_LINE_CHECKS = {
    _FAILURE_FLAG_BY_COLUMN[check.column]: check
    for check in SOURCE_CHECKS
    if check.table == "raw_lineitem"
}
# A line that fails one of these is quarantined. Warnings are only counted.
_ERROR_CHECK_NAMES = {
    flag: check.name for flag, check in _LINE_CHECKS.items() if check.severity == ERROR
}


def _build_item_fact(lines: DataFrame, star: Star, scratch: Scratch) -> DataFrame:
    """Build item fact rows for a batch of staged lines, pruning orders and offers by its keys."""
    batch_keys = scratch.save(
        lines.groupBy("part_key", "supplier_key").agg(
            expr("array(min(order_key), max(order_key)) AS order_range")
        )
    )
    star.narrow("stg_part_suppliers", batch_keys, "part_key", "supplier_key")
    star.narrow("stg_parts", batch_keys, "part_key")
    star.narrow("stg_suppliers", batch_keys, "supplier_key")
    bounds = batch_keys.selectExpr("explode(order_range) AS order_key")
    orders = star["stg_orders"].where(build_key_range_filter(bounds, "order_key"))
    return facts.item_fact_from_lines(orders, lines, star["int_part_suppliers_v2"])


def stream_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Price incoming lines, join them to their orders and offers, and append them to the item fact.

    Each micro-batch reads the current state of the other sources. The stream starts from the oldest
    line, so ``target`` must not be a warehouse whose item fact is populated by a batch build.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    table = warehouse.table("fct_order_items")

    def write_batch(lines: DataFrame, run: Run) -> None:
        with Scratch(spark) as scratch:
            items = validate_contract(
                table.name, _build_item_fact(lines, Star(sources), scratch)
            )
            table.append(items, run, recompute=repriced)

    # A micro-batch reads every column of its stream, so drop unused columns up front.
    unused_cols = ("order_item_key", "return_flag", "ship_instructions", "comment")
    stream = staging.line_items(pace.read(sources, "raw_lineitem")).drop(*unused_cols)
    return run_stream(stream, table.name, warehouse, pace, write_batch).selectExpr(
        "order_item_key",
        "order_key",
        "order_date",
        "customer_key",
        "part_key",
        "supplier_key",
        "supplier_cost",
        "gross_item_sales_amount",
        "net_item_sales_amount",
    )


def _find_orphaned_keys(
    lines: DataFrame, parents: TableProvider, scratch: Scratch
) -> DataFrame:
    """Return the foreign keys in ``lines`` that have no parent row, labelled by ``column_name``.

    The result is computed from the key columns alone and materialized. As long as the keys are few,
    neither the lines nor the parent tables need a shuffle.
    """
    fk_checks = [
        check for check in _LINE_CHECKS.values() if isinstance(check, Relationship)
    ]
    keys = lines.unpivot(
        [], [check.column for check in fk_checks], "column_name", "key"
    )
    keys = scratch.save(keys.dropna().distinct())

    def find_orphans(check: Relationship) -> DataFrame:
        parent_keys = parents[check.parent].selectExpr(f"{check.parent_column} AS key")
        return anti_join_small_batch(
            keys.where(col("column_name") == check.column), parent_keys
        )

    return scratch.save(union_all(map(find_orphans, fk_checks)))


def flag_failed_checks(
    lines: DataFrame, parents: TableProvider, scratch: Scratch
) -> DataFrame:
    """Add a boolean column to the raw lines for each declared check, true where the check fails."""
    flagged = lines
    orphaned_keys = _find_orphaned_keys(lines, parents, scratch)
    for flag, check in _LINE_CHECKS.items():
        if isinstance(check, Relationship):
            keys = orphaned_keys.where(col("column_name") == check.column)
            flagged = mark_matches(flagged, keys, {check.column: "key"}, flag)
        else:
            flagged = flagged.withColumn(flag, check.is_suspect().eqNullSafe(True))
    return flagged


def stream_line_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route incoming lines to the clean or quarantine table, and count failures by day."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    counts = warehouse.table(DAILY_LINE_CHECKS)
    has_error = expr(" OR ".join(_ERROR_CHECK_NAMES))
    failures = array(
        *(when(col(flag), name) for flag, name in _ERROR_CHECK_NAMES.items())
    )
    failed_checks = array_compact(failures).alias("failed_checks")

    def write_batch(batch: DataFrame, run: Run) -> None:
        with Scratch(spark) as scratch:
            flagged = scratch.save(flag_failed_checks(batch, sources, scratch))
            clean = flagged.where(~has_error).select(*batch.columns)
            quarantined = flagged.where(has_error).select(*batch.columns, failed_checks)
            daily_counts = flagged.groupBy(expr("date(loaded_at) AS load_date")).agg(
                count("*").alias("line_count"),
                *(count_if(flag).alias(flag) for flag in _LINE_CHECKS),
                count_if(has_error).alias("quarantined"),
            )
            run_all(
                spark,
                lambda: warehouse.table(CLEAN_LINES).append(clean, run),
                lambda: warehouse.table(QUARANTINED_LINES).append(quarantined, run),
                lambda: upsert_totals(counts, daily_counts, ["load_date"], run),
            )

    return run_stream(
        pace.read(sources, "raw_lineitem"), counts.name, warehouse, pace, write_batch
    )
