"""The warehouse root folder and the partition specs of its large tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.catalog import (
    create_schema,
    parquet_identifier,
    register_partitions,
    register_table,
    register_view,
)
from tallyhouse.storage.files import Folder, ManagedFolder
from tallyhouse.storage.scratch import get_checkpoint_dir
from tallyhouse.storage.table import Partitioning, Table

BY_ORDER_MONTH = Partitioning(
    "order_month",
    "date",
    "trunc(order_date, 'month')",
    "order_date",
    then_by=("order_key",),
)

# A history table keeps the latest version of every key in one partition. Superseded versions move
# to a partition for the run that superseded them, which later runs never read or rewrite.
LATEST_VERSIONS_PARTITION = "none"
BY_SUPERSEDING_RUN = Partitioning(
    "superseded_in", "string", f"'{LATEST_VERSIONS_PARTITION}'"
)

KEYS_PER_RANGE = 1 << 22
KEY_PARTITIONS = 4096


def partition_by_key_range(key: str) -> Partitioning:
    """Return a spec that assigns key ranges round-robin to a fixed number of partitions.

    Keys increase over time, so a micro-batch of recent keys touches only a few partitions.
    """
    expression = f"{key} div {KEYS_PER_RANGE} % {KEY_PARTITIONS}"
    return Partitioning("key_range", "bigint", expression, sort_by=key)


PARTITIONINGS = {
    "int_order_items": BY_ORDER_MONTH,
    "fct_order_items": BY_ORDER_MONTH,
    "fct_orders": BY_ORDER_MONTH,
    "current_orders": partition_by_key_range("o_orderkey"),
    "order_totals": partition_by_key_range("order_key"),
    "order_status_changes": partition_by_key_range("order_key"),
    "order_status_history": partition_by_key_range("order_key"),
    "new_offers": partition_by_key_range("part_key"),
    "customer_activity": Partitioning("block", "date", "block_start", "customer_key"),
}
HISTORY_SUFFIX = "_snapshot"


class Warehouse:
    """The tables under ``location``, which defaults to a new folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._own_folder = (
            None if location else ManagedFolder(spark, get_checkpoint_dir(spark))
        )
        self.location = (self._own_folder or Folder(spark, location)).absolute()

    def table(self, name: str) -> Table:
        """Return a table, which may not exist yet. ``schema.table`` maps to a schema subfolder."""
        is_history = name.endswith(HISTORY_SUFFIX)
        partitioning = BY_SUPERSEDING_RUN if is_history else PARTITIONINGS.get(name)
        return Table(
            self.spark, f"{self.location}/{name.replace('.', '/')}", partitioning
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def discard_superseded(self, names: Iterable[str]) -> None:
        """Delete old versions of the given tables, if this instance created the warehouse folder.

        A warehouse at an explicit location may have other readers, so nothing is deleted from it.
        """
        if self._own_folder:
            for name in names:
                for folder in self.table(name).unused_folders():
                    self._own_folder.remove_inside(folder)

    def register(self, schema: str, name: str, as_view: bool = False) -> None:
        """Register the stored table ``name`` in the catalog as ``schema.name``.

        A catalog table needs all rows in one folder. A view reads upserted partitions in place.
        """
        create_schema(self.spark, schema, f"{self.location}/{schema}")
        register_fn = register_partitions if as_view else register_table
        register_fn(self.table(name), f"{schema}.{name}")

    def export(self, schema: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it as ``schema.name`` and read it back from the catalog."""
        full_name = f"{schema}.{name}"
        table = self.table(full_name)
        table.replace(df)
        create_schema(self.spark, schema, f"{self.location}/{schema}")
        register_view(
            self.spark,
            full_name,
            f"SELECT * FROM {parquet_identifier(table.location())}",
        )
        return self.spark.table(full_name)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view for SQL users and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
