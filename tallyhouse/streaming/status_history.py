"""An SCD Type 2 history of order status, maintained from the order change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.neighbours import add_adjacent_rows
from tallyhouse.sources.changes import CHANGE_ORDER, is_delete
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Run
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

STATUS_CHANGES = "order_status_changes"
STATUS_HISTORY = "order_status_history"

# Maximum number of changes per order that a single task sorts.
BLOCK_SIZE = 1_000_000


def build_status_versions(
    changes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build status versions from the complete, deduplicated change history of a set of orders.

    A change is a transition if its status or delete flag differs from the previous change's. Each
    transition closes the previous version and, unless it is a delete, opens a new one.
    """
    block = expr(f"struct(load_no, change_id DIV {block_size:d})")

    def add_lag_and_lead(df: DataFrame, *columns: str) -> DataFrame:
        return add_adjacent_rows(df, "order_key", CHANGE_ORDER, block, columns)

    transitions = add_lag_and_lead(changes, "is_delete", "status_code").where(
        "NOT (previous.is_delete <=> is_delete AND previous.status_code <=> status_code)"
    )
    return (
        add_lag_and_lead(
            transitions.selectExpr(*changes.columns), "is_delete", "loaded_at"
        )
        .where("NOT is_delete")
        .selectExpr(
            "change_id",
            "order_key",
            "status_code",
            "loaded_at AS valid_from",
            "next.loaded_at AS valid_to",
            "coalesce(next.is_delete, false) AS is_deleted",
        )
    )


def stream_order_status_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's status history, with a validity interval for every version.

    A late change can split, shorten or remove any version of its order. The relevant columns of all
    changes are therefore retained, and each micro-batch rebuilds the history of only its orders.
    """
    warehouse = Warehouse(spark, target)
    log = warehouse.table(STATUS_CHANGES)
    history = warehouse.table(STATUS_HISTORY)

    def write_batch(batch: DataFrame, run: Run) -> None:
        with Scratch(spark) as scratch:
            changes = scratch.save(batch.distinct())
            if log.exists():
                existing = log.lookup(changes.select("order_key").distinct())
                changes = scratch.save(changes.unionByName(existing).distinct())
            log.upsert(changes, ["order_key"], run)
            history.upsert(
                scratch.save(build_status_versions(changes)), ["order_key"], run
            )

    stream = (
        pace.read(Sources(spark, source), "orders_changes")
        .withColumn("is_delete", is_delete())
        .selectExpr(
            *CHANGE_ORDER,
            "o_orderkey AS order_key",
            "o_orderstatus AS status_code",
            "is_delete",
            "loaded_at",
        )
    )
    return run_stream(stream, history.name, warehouse, pace, write_batch)
