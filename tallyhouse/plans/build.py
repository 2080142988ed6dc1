"""Build or refresh all warehouse models.

Tables are written in dependency order and read back by downstream models, so nothing is computed
twice. Independent tables are written concurrently. Each table is updated atomically, and an
interrupted run can be restarted by rerunning it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.concurrency import run_dag
from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.loads.offers import OFFERS, load_offers
from tallyhouse.loads.order_items import ORDER_ITEMS, load_order_items
from tallyhouse.models.aggregates import gross_revenue, order_month
from tallyhouse.models.intermediate import OFFER_VERSIONS
from tallyhouse.models.star import MODELS, TABLES, VIEWS, Star
from tallyhouse.operators.frames import union_all
from tallyhouse.session import temporary_defaults
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.catalog import register_view
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.warehouse import Warehouse, publish_view
from tallyhouse.timeline import EXTRACTED_ON, LAST_LOAD, get_load_time

INCREMENTAL_MODELS = (ORDER_ITEMS, *OFFER_VERSIONS.values())

DEFAULT_SCHEMA = "default"
# Catalog view that always points to the latest version of the offers model.
LATEST_OFFERS_VIEW = "int_part_suppliers"

# Column names used for gross sales across models.
_GROSS_COLUMNS = ("gross_item_sales_amount", "gross_revenue", "total_gross_sales")

# Without this setting, shuffle files for completed tables remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def publish_model(
    star: Star,
    warehouse: Warehouse,
    name: str,
    run: str | None,
    full_refresh: bool,
    schema: str = DEFAULT_SCHEMA,
) -> None:
    """Publish a model as a view, incremental table or rebuilt table, and pin it in ``star``.

    Tables are registered in the catalog under ``schema``. The order items table is registered as a
    view because its monthly partitions are spread across the directories of multiple runs.
    """
    if name in VIEWS:
        star.pin(name, publish_view(name, star[name]))
        return
    table = warehouse.table(name)
    if name == ORDER_ITEMS:
        load_order_items(star, warehouse, run, full_refresh)
    elif name in OFFER_VERSIONS.values():
        load_offers(table, star[name], run, full_refresh)
    else:
        star.store(name, table)
    warehouse.register(schema, name, as_view=name == ORDER_ITEMS)
    if name == OFFERS:
        register_view(
            star.spark,
            f"{schema}.{LATEST_OFFERS_VIEW}",
            f"SELECT * FROM {schema}.{name}",
        )
    star.pin_stored(warehouse, [name])


def refresh_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date,
    run: str | None = None,
    full_refresh: bool = False,
    schema: str = DEFAULT_SCHEMA,
) -> Star:
    """Run a scheduled refresh: load the incremental tables and rebuild the others from them.

    Pass the same ``run`` on restart to skip loads that the interrupted run completed.
    Return a ``Star`` pinned to the published models.
    """
    star = Star(sources, as_of)
    with temporary_defaults(sources.spark, _SHUFFLE_CLEANUP_SETTINGS):
        run_dag(
            sources.spark,
            lambda name: publish_model(
                star, warehouse, name, run, full_refresh, schema
            ),
            after={name: model.inputs for name, model in MODELS.items()},
        )
    return star


def summarize_models(star: Star) -> DataFrame:
    """Return each model's row count and, where applicable, total gross sales."""

    def summarize_model(name: str) -> DataFrame:
        gross = next(
            (column for column in _GROSS_COLUMNS if column in star[name].columns),
            "NULL",
        )
        return star[name].selectExpr(
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"CAST(sum({gross}) AS {GROSS_TOTAL_TYPE}) AS gross_total",
        )

    return union_all(map(summarize_model, MODELS))


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACTED_ON,
) -> DataFrame:
    """Build and publish all 24 models with a full refresh, and return a summary of each."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    return summarize_models(
        refresh_warehouse(sources, warehouse, as_of, full_refresh=True)
    )


def replay_refreshes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_load: int = LAST_LOAD,
) -> DataFrame:
    """Refresh after the initial extract and each incremental load, returning monthly totals per run.

    The ``fct_order_items`` totals are materialized after each run, so the result does not depend on
    superseded tables.
    """
    warehouse = Warehouse(spark, target)
    scratch = Scratch(spark)
    totals = []
    for sources in Sources(spark, source).states(last_load):
        as_of = get_load_time(sources.load_no).date()
        items = refresh_warehouse(sources, warehouse, as_of, sources.state_name)[
            "fct_order_items"
        ]
        monthly_df = items.groupBy(
            lit(sources.load_no).alias("run_no"), order_month()
        ).agg(
            count("*").alias("item_count"),
            gross_revenue(),
            F.sum("supplier_cost").cast(GROSS_TOTAL_TYPE).alias("total_expense"),
        )
        totals.append(scratch.save(monthly_df))
        warehouse.discard_superseded(TABLES)
    return union_all(totals)
