"""The customer, supplier, product and time dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval

from tallyhouse.models.contracts import CONTRACTS
from tallyhouse.operators.joins import skew_join
from tallyhouse.timeline import Calendar


def _join_nation_and_region(
    df: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join nation and region names to customers or suppliers, dropping unmatched rows."""
    nation_names = nations.selectExpr("nation_key", "region_key", "name AS nation")
    region_names = regions.selectExpr("region_key", "name AS region")
    return df.join(nation_names, "nation_key").join(region_names, "region_key")


def customers(
    staged: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    flags: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """Build the customer dimension with geography, lifetime value, tier and value flags.

    Lifetime value, tier and flags are null for customers with no orders. ``flags`` and ``tiers``
    have one row per customer, so the optimizer eliminates their joins and the orders scan from
    queries that do not use their columns.
    """
    customers_df = _join_nation_and_region(staged, nations, regions)
    lifetime_values_df = flags.join(tiers.drop("lifetime_value"), "customer_key")
    return skew_join(
        customers_df, lifetime_values_df, "customer_key", "left"
    ).selectExpr(*CONTRACTS["dim_customers"])


def suppliers(staged: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the supplier dimension with nation and region names."""
    return _join_nation_and_region(staged, nations, regions).selectExpr(
        *CONTRACTS["dim_suppliers"]
    )


def parts(staged: DataFrame) -> DataFrame:
    """Build the product dimension, including products with no sales."""
    return staged.selectExpr(
        "part_key",
        "manufacturer",
        "name",
        "brand",
        "type",
        "size",
        "container",
        "retail_price",
    )


def hours(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Generate an hourly time spine covering the calendar."""
    start_timestamp = lit(calendar.start).cast("timestamp_ntz")
    offset = make_dt_interval(hours=col("id").cast("int"))
    range_df = spark.range(calendar.days * 24, numPartitions=1)
    return range_df.select((start_timestamp + offset).alias("date_hour"))


def days(all_hours: DataFrame) -> DataFrame:
    """Derive a daily time spine from the hourly one."""
    return all_hours.where("hour(date_hour) = 0").selectExpr(
        "date(date_hour) AS date_day"
    )
