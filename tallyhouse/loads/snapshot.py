"""Slowly changing dimension (SCD) Type 2 snapshots of source tables, including order history.

Orders use the order date as ``updated_at`` by default, so a status-only change creates no version.
To track status changes, use a different ``updated_at`` or ``tallyhouse.streaming.status_history``.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyhouse.concurrency import run_all
from tallyhouse.functions.dates import literal, next_midnight
from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.operators.history import compute_history_changes
from tallyhouse.operators.rolling import compute_daily_active_totals
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import (
    HISTORY_SUFFIX,
    LATEST_VERSIONS_PARTITION,
    Warehouse,
)
from tallyhouse.timeline import EXTRACTED_ON, LAST_LOAD, Calendar, get_load_time


@dataclass(frozen=True)
class Snapshot:
    """An SCD Type 2 snapshot that tracks changes by ``key`` using SQL expression ``updated_at``."""

    subject: str
    key: tuple[str, ...]
    updated_at: str
    close_deleted: bool = True

    @property
    def table(self) -> str:
        return self.subject + HISTORY_SUFFIX

    @property
    def rejects(self) -> str:
        return f"{self.table}_rejects"

    def take(self, source: DataFrame, warehouse: Warehouse, run_at: datetime) -> Table:
        """Update the history table from the source as of ``run_at``. Idempotent per ``run_at``.

        Only the latest version of each key is read. Rows with a null or duplicate key or a null
        timestamp are excluded and appended to the rejects table with the rejection reason.
        """
        history = warehouse.table(self.table)
        run_id = f"{run_at:%Y%m%dT%H%M%S%f}"
        incoming_df = source.withColumn(
            "updated_at", expr(self.updated_at).cast("timestamp_ntz")
        )
        with Scratch(warehouse.spark) as scratch:
            closed_at = run_at if self.close_deleted else None
            changes = compute_history_changes(
                get_latest_versions(history), incoming_df, self.key, scratch, closed_at
            )
            partition = when(col("is_superseded"), run_id).otherwise(
                LATEST_VERSIONS_PARTITION
            )
            versions_df = changes.versions.withColumn(
                history.partitioning.column, partition
            )
            rejects_df = changes.rejects.withColumn("run_at", literal(run_at))
            run_all(
                warehouse.spark,
                lambda: history.replace_partitions(
                    versions_df.drop("is_superseded"), run_id
                ),
                lambda: warehouse.table(self.rejects).append(rejects_df, run_id),
            )
        return history


ORDER_HISTORY = Snapshot("orders", ("o_orderkey",), "o_orderdate")
SNAPSHOT = ORDER_HISTORY.table
REJECTS = ORDER_HISTORY.rejects


def get_latest_versions(history: Table) -> DataFrame | None:
    """Return the latest version of each key, open or closed, or None before the first run."""
    if not history.exists():
        return None
    state = history.state()
    return history.read(
        state=state.without(state.partitions.keys() - {LATEST_VERSIONS_PARTITION})
    )


def snapshot_orders(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    close_deleted: bool = True,
    updated_at: str = ORDER_HISTORY.updated_at,
) -> Table:
    """Update the order history table from the orders as of ``run_at``."""
    snapshot = replace(
        ORDER_HISTORY, updated_at=updated_at, close_deleted=close_deleted
    )
    return snapshot.take(raw_orders, warehouse, run_at)


def compute_daily_active_orders(history_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the count and value of orders active at the start of each calendar day, by status."""
    intervals_df = history_df.select(
        next_midnight(col("valid_from")).alias("starts_on"),
        next_midnight(col("valid_to")).alias("ends_before"),
        col("o_orderstatus").alias("status_code"),
        col("o_totalprice").alias("amount"),
    )
    return compute_daily_active_totals(
        intervals_df, ["status_code"], calendar
    ).selectExpr(
        "date_day",
        "status_code",
        "in_force AS order_count",
        f"CAST(amount AS {GROSS_TOTAL_TYPE}) AS total_price",
    )


def replay_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_load: int = LAST_LOAD,
) -> DataFrame:
    """Snapshot orders after the initial extract and each change load, and return all versions."""
    warehouse = Warehouse(spark, target)
    for sources in Sources(spark, source).states(last_load):
        snapshot_orders(
            sources["raw_orders"], warehouse, get_load_time(sources.load_no)
        )
    return (
        warehouse.table(SNAPSHOT)
        .read()
        .selectExpr(
            "o_orderkey AS order_key",
            "version_no",
            "o_custkey AS customer_key",
            "o_orderstatus AS status_code",
            "o_totalprice AS total_price",
            "updated_at",
            "valid_from",
            "valid_to",
        )
    )


def orders_point_in_time(
    spark: SparkSession,
    source: str,
    built: str | None = None,
    as_of: date = EXTRACTED_ON,
) -> DataFrame:
    """Return point-in-time order totals for each calendar day from the order history.

    Unless ``built`` points to an existing warehouse with the history, the weekly snapshots are
    replayed using only the four required columns.
    """
    warehouse = Warehouse(spark, built)
    columns = ["o_orderdate", "o_orderstatus", "o_totalprice"]
    if not built:
        for sources in Sources(spark, source).states(LAST_LOAD):
            orders_df = sources["raw_orders"].select(*ORDER_HISTORY.key, *columns)
            snapshot_orders(orders_df, warehouse, get_load_time(sources.load_no))
    return compute_daily_active_orders(
        warehouse.table(SNAPSHOT).read(), Calendar.around(as_of)
    )
