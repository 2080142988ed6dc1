"""Register stored tables in the session catalog for SQL-only clients.

Each catalog entry is updated in a single operation, and only after the data is written. Readers
see either the old or the new version, and a failed publish leaves the old version in place.
"""

from threading import Lock

from pyspark.sql import SparkSession

from tallyhouse.operators.schemas import to_ddl, require_schema
from tallyhouse.storage.table import Table

# Marks catalog objects owned by this library. Other objects are never modified.
_COMMENT = "Published by tallyhouse"
_CATALOG_LOCK = Lock()


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    with _CATALOG_LOCK:
        if not spark.catalog.databaseExists(schema):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_literal(location)}"
            )


def register_table(table: Table, name: str) -> None:
    """Register ``name`` as an external Parquet table at the table's location.

    A partitioned table also exposes its partition column to allow partition pruning. Raises
    ``SchemaError`` if the schema differs from the registered one, since that would break readers.
    """
    spark = table.spark
    location = _quote_literal(table.location())
    partitioning = table.partitioning
    partition_schema = (
        {partitioning.column: partitioning.data_type} if partitioning else {}
    )
    columns = table.state().schema | partition_schema
    with _CATALOG_LOCK:
        if _is_published(spark, name):
            require_schema(name, dict(spark.table(name).dtypes), columns)
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        partition_clause = ""
        if partitioning:
            # Per-partition locations tracked in the catalog could not be updated atomically.
            spark, partition_clause = (
                spark.newSession(),
                f"PARTITIONED BY ({partitioning.column})",
            )
            spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {partition_clause}"
            f" LOCATION {location} COMMENT '{_COMMENT}'"
        )


def register_partitions(table: Table, name: str) -> None:
    """Register a view over a table's current partitions without copying them to one directory."""
    spec = table.partitioning
    columns = [
        *table.state().schema,
        f"{spec.data_type}({spec.column}) AS {spec.column}",
    ]
    queries = (
        f"SELECT {', '.join(columns)} FROM {parquet_identifier(location)}"
        f" WHERE {spec.name} IN ({', '.join(map(_quote_literal, partitions))})"
        for location, partitions in table.locations().items()
    )
    register_view(table.spark, name, " UNION ALL ".join(queries))


def parquet_identifier(location: str) -> str:
    """Return the Spark SQL identifier for a directory of Parquet files."""
    return f"parquet.`{location.replace('`', '``')}`"


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a permanent view. Unlike a table, its schema can change in the same step."""
    with _CATALOG_LOCK:
        if _is_published(spark, name):
            spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            spark.sql(f"CREATE VIEW {name} COMMENT '{_COMMENT}' AS {query}")


def _is_published(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).description != _COMMENT:
        raise ValueError(
            f"{name} exists in the catalog and was not published by this library"
        )
    return True


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
