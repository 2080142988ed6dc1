"""Supplier inventory, delivery performance and substitutability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.functions.money import GROSS_TOTAL_TYPE
from tallyhouse.models.star import Star
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch


def inventory_position(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Summarize suppliers, stock, value and the cheapest in-stock supplier per offered product."""
    supplier_inventory = (
        Star.open(spark, source, built)["int_part_suppliers_v2"]
        .groupBy("part_key", "supplier_key")
        .agg(
            expr("any(available_quantity > 0) AS is_stocked"),
            expr("sum(available_quantity) AS units"),
            expr("sum(total_inventory_value) AS value"),
            expr("min(cost) FILTER (WHERE available_quantity > 0) AS cost"),
        )
    )
    cheapest_offer_expr = (
        "min(struct(cost, supplier_key)) FILTER (WHERE cost IS NOT NULL)"
    )
    return supplier_inventory.groupBy("part_key").agg(
        expr("count(*) AS supplier_count"),
        expr("count_if(is_stocked) AS stocked_suppliers"),
        expr("sum(units) AS available_quantity"),
        expr(f"CAST(sum(value) AS {GROSS_TOTAL_TYPE}) AS total_inventory_value"),
        expr(f"({cheapest_offer_expr}).supplier_key AS best_supplier_key"),
        expr("min(cost) AS best_cost"),
    )


def delivery_timeliness(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Summarize late arrivals and transit times of delivered items by supplier and ship mode.

    The exact 90th percentile is computed from a histogram of transit days, which avoids sorting
    all items of a large supplier.
    """
    group_cols = ["supplier_key", "ship_mode"]
    histogram = (
        Star.open(spark, source, built)["fct_order_items"]
        .where("receipt_date >= ship_date AND commit_date IS NOT NULL")
        .groupBy(*group_cols, expr("datediff(receipt_date, ship_date) AS transit"))
        .agg(
            expr("count(*) AS items"),
            expr("count_if(receipt_date > commit_date) AS late"),
        )
    )
    running_window = Window.partitionBy(group_cols).orderBy("transit")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    covers_p90 = (
        F.sum("items").over(running_window) * 10 >= F.sum("items").over(full_window) * 9
    )
    return (
        histogram.withColumn("covers_p90", covers_p90)
        .groupBy(group_cols)
        .agg(
            expr("sum(items) AS delivered_items"),
            expr("sum(late) AS late_items"),
            expr("sum(late) / sum(items) AS late_rate"),
            expr("sum(transit * items) / sum(items) AS avg_transit_days"),
            expr("min(transit) FILTER (WHERE covers_p90) AS p90_transit_days"),
        )
    )


def compute_sourcing_groups(offers: DataFrame) -> DataFrame:
    """Group suppliers transitively by shared products, with supplier and product counts."""
    spark = offers.sparkSession
    with Scratch(spark) as scratch:
        members = Scratch(spark).save(_assign_supplier_groups(offers, scratch))
    group_sizes = members.groupBy("group_key").agg(
        count("*").alias("group_suppliers"), F.sum("products").alias("group_products")
    )
    return skew_join(members, group_sizes, "group_key").selectExpr(
        "supplier_key", "group_key", "group_suppliers", "group_products"
    )


def _assign_supplier_groups(offers: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each supplier's connected component and the number of ``products`` it is the lead for.

    A product's ``lead`` is its lowest supplier key. Linking suppliers to the lead yields the same
    components as linking all pairs, needs only one edge per offer, and counts each product once.
    """
    part_suppliers = scratch.save(offers.select("part_key", "supplier_key").distinct())
    leads = part_suppliers.groupBy("part_key").agg(F.min("supplier_key").alias("lead"))
    edges = scratch.save(
        skew_join(part_suppliers, leads, "part_key").select("supplier_key", "lead")
    )
    components = find_connected_components(edges, scratch).toDF("supplier_key", "root")
    return (
        edges.groupBy("supplier_key")
        .agg(expr("count_if(supplier_key = lead) AS products"))
        .join(components, "supplier_key", "left")
        .selectExpr(
            "supplier_key", "coalesce(root, supplier_key) AS group_key", "products"
        )
    )


def supplier_sourcing_groups(
    spark: SparkSession, source: str, built: str | None = None
) -> DataFrame:
    """Find disjoint supply markets. A supplier in a singleton group has no substitute."""
    return compute_sourcing_groups(
        Star.open(spark, source, built)["int_part_suppliers_v2"]
    )
