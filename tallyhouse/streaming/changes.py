"""Apply the order and offer change data capture (CDC) logs as they arrive.

The state store holds the highest-precedence change for each key, including deletes. Late and
duplicate changes are compared against it, so a stale change cannot overwrite it.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.star import Star
from tallyhouse.operators.joins import anti_join_small_batch
from tallyhouse.sources.changes import (
    get_earliest_changes,
    is_delete,
    get_latest_changes,
    get_upsert_rows,
)
from tallyhouse.sources.reader import Sources
from tallyhouse.sources.schemas import CHANGE_LOGS
from tallyhouse.storage.table import Run
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream, staged

CURRENT_ORDERS = "current_orders"
NEW_OFFERS = "new_offers"


def stream_orders_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a replica of the raw orders by applying upserts and deletes from the change log."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    log = CHANGE_LOGS["raw_orders"]
    table = warehouse.table(CURRENT_ORDERS)
    if not table.exists():
        table.replace(sources["raw_orders"])

    def write_batch(batch: DataFrame, run: Run) -> None:
        with staged(batch, spark) as changes:
            table.upsert(
                get_upsert_rows(changes),
                log.key,
                run,
                delete=changes.where(is_delete()),
            )

    latest_changes = get_latest_changes(pace.read(sources, log.name), log.key)
    return run_stream(
        latest_changes, table.name, warehouse, pace, write_batch
    ).selectExpr(
        "o_orderkey AS order_key",
        "o_custkey AS customer_key",
        "o_orderstatus AS status_code",
        "o_totalprice AS total_price",
        "o_orderdate AS order_date",
        "loaded_at",
    )


def stream_new_offers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record the earliest version of each offer that is not in the raw table."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    log = CHANGE_LOGS["raw_partsupp"]
    table = warehouse.table(NEW_OFFERS)

    def write_batch(batch: DataFrame, run: Run) -> None:
        with staged(batch, spark) as listings:
            new_listings = anti_join_small_batch(
                listings, sources["raw_partsupp"].select(*log.key)
            )
            with staged(
                _join_parts_and_suppliers(new_listings, Star(sources)), spark
            ) as offers:
                table.upsert(offers, ["part_key", "supplier_key"], run)

    upserts = (
        pace.read(sources, log.name)
        .where(~is_delete())
        .drop("op", "ps_comment", "loaded_at")
    )
    return run_stream(
        get_earliest_changes(upserts, log.key), table.name, warehouse, pace, write_batch
    )


def _join_parts_and_suppliers(listings: DataFrame, star: Star) -> DataFrame:
    return (
        listings.withColumnsRenamed(
            {"ps_partkey": "part_key", "ps_suppkey": "supplier_key"}
        )
        .join(star["stg_parts"], "part_key")
        .join(star["stg_suppliers"], "supplier_key")
        .selectExpr(
            "part_key",
            "supplier_key",
            "load_no",
            "nation_key",
            "ps_availqty AS available_quantity",
            "ps_supplycost AS cost",
            "retail_price - ps_supplycost AS supply_margin",
        )
    )
