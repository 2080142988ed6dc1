"""Publish the data marts to the catalog and generate their data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_dag
from tallyhouse.models.star import DEPRECATED_ON, TABLES, Star
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.build import LATEST_OFFERS_VIEW, publish_model
from tallyhouse.storage.warehouse import PARTITIONINGS, Warehouse

MART_SCHEMA = "marts"
MARTS = tuple(
    name for name in TABLES if name.startswith(("dim_", "fct_", LATEST_OFFERS_VIEW))
)


def build_data_dictionary(spark: SparkSession, schema: str = MART_SCHEMA) -> DataFrame:
    """Return each column's type and null count, with its table's row count and deprecation date.

    Each published table or view is read once from the catalog. Partition columns are excluded.
    """

    def profile_table(name: str) -> DataFrame:
        df = spark.table(f"{schema}.{name}")
        if name in PARTITIONINGS:
            df = df.drop(PARTITIONINGS[name].column)
        entries = (
            f"'{col}', '{dtype}', count(*) - count({col})" for col, dtype in df.dtypes
        )
        stack_expr = (
            f"stack({len(df.columns)}, {', '.join(entries)}) AS (name, kind, nulls)"
        )
        return df.selectExpr("count(*) AS row_count", stack_expr).select(
            lit(name).alias("table_name"),
            F.col("name").alias("column_name"),
            F.col("kind").alias("data_type"),
            "row_count",
            F.col("nulls").alias("null_count"),
            lit(DEPRECATED_ON.get(name)).cast("date").alias("deprecation_date"),
        )

    return union_all(map(profile_table, (*MARTS, LATEST_OFFERS_VIEW)))


def publish_marts(star: Star, warehouse: Warehouse, schema: str) -> DataFrame:
    """Rebuild the marts and offers, update the catalog, and return the data dictionary."""
    run_dag(
        star.spark,
        lambda name: publish_model(star, warehouse, name, None, True, schema),
        after={name: TABLES[name].inputs for name in MARTS},
    )
    return build_data_dictionary(star.spark, schema)


def publish_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Publish the marts and both offer versions to the catalog, and return the data dictionary."""
    return publish_marts(Star.open(spark, source), Warehouse(spark, target), schema)
