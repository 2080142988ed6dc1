"""Offer history and supplier margins based on the cost in effect when each order was placed.

The offer table only keeps each offer's first version, so its margins ignore later price changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.loads.snapshot import Snapshot
from tallyhouse.operators.joins import allow_skew_split
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.timeline import LAST_LOAD, get_load_time

OFFER_HISTORY = Snapshot("offers", ("ps_partkey", "ps_suppkey"), "loaded_at")

# An offer's first version also applies to orders placed before it was loaded.
_POINT_IN_TIME_JOIN_CONDITION = """
    l_partkey = ps_partkey AND l_suppkey = ps_suppkey AND o_ordertime IS NOT NULL
    AND (version_no = 1 OR valid_from <= o_ordertime)
    AND (valid_to IS NULL OR o_ordertime < valid_to)
"""


def compute_supplier_margins(
    orders_df: DataFrame, line_items_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each supplier's item count, plus sales, cost and margin for items that can be costed.

    Validity intervals never overlap, so each line item matches at most one offer version. Each run
    adds at most one version per offer.
    """
    items_df = line_items_df.join(orders_df, expr("l_orderkey = o_orderkey"))
    costed_filter = "FILTER (WHERE ps_supplycost * l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL)"
    return (
        allow_skew_split(
            items_df.join(history_df, expr(_POINT_IN_TIME_JOIN_CONDITION), "left")
        )
        .groupBy(col("l_suppkey").alias("supplier_key"))
        .agg(
            count("*").alias("item_count"),
            expr(f"count(*) {costed_filter}").alias("costed_items"),
            expr(f"sum(l_extendedprice) {costed_filter}").alias("sales"),
            expr(f"sum(ps_supplycost * l_quantity) {costed_filter}").alias("cost"),
        )
        .selectExpr(
            "* EXCEPT (sales, cost)",
            f"CAST(sales AS {GROSS_TOTAL_TYPE}) AS total_gross_sales",
            f"CAST(cost AS {GROSS_TOTAL_TYPE}) AS total_supplier_cost",
            f"CAST(sales - cost AS {GROSS_TOTAL_TYPE}) AS gross_margin",
        )
    )


def margin_at_historical_cost(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_load: int = LAST_LOAD,
) -> DataFrame:
    """Snapshot the offers after each load and return supplier margins at point-in-time cost."""
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    for state in sources.states(last_load):
        OFFER_HISTORY.take(
            state["raw_partsupp"], warehouse, get_load_time(state.load_no)
        )
    latest_state = sources.after_load(last_load)
    history_df = warehouse.table(OFFER_HISTORY.table).read()
    return compute_supplier_margins(
        latest_state["raw_orders"], latest_state["raw_lineitem"], history_df
    )
