"""Write streams to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.session import temporary_defaults
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Batch, Run, Table
from tallyhouse.storage.warehouse import Warehouse

# Without a watermark, state grows with the number of keys, so keep it on disk in RocksDB with
# changelog checkpointing. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval and rate limit of a streaming query.

    With an interval in ``every``, such as ``"5 minutes"``, the query runs until stopped instead of
    ending once caught up. ``max_files`` caps the files per micro-batch; the rest go to later ones.
    """

    every: str | None = None
    max_files: int | None = None

    def read(self, sources: Sources, name: str) -> DataFrame:
        """Read a source as a stream, using its declared schema."""
        options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return sources.stream(name, options)


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    table_name: str,
    warehouse: Warehouse,
    config: TriggerConfig,
    write_batch: Callable[[DataFrame, Run], None],
) -> DataFrame:
    """Run a streaming query that maintains ``table_name``, and read that table when it terminates.

    ``write_batch`` receives each micro-batch of new or changed rows and its run ID. Checkpoints are
    stored in the warehouse. On restart, Spark replays the unfinished batch with the same run ID,
    and tables that have already committed it skip it.
    """
    spark = warehouse.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, Batch(query_id, batch_id))

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    # A query copies the session config when it starts, so the settings are needed only until then.
    with _STREAM_START_LOCK, temporary_defaults(spark, STATE_SETTINGS):
        query = (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{warehouse.location}/stream_progress/{table_name}",
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table = warehouse.table(table_name)
    if not table.exists():
        write_batch(
            create_literal_df(spark, [], dict(stream.dtypes)), "nothing arrived"
        )
    return table.read()


@contextmanager
def staged(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a micro-batch as a regular DataFrame of ``spark`` for the duration of the block.

    The streaming plan executes exactly once, so its state advances even if the write is skipped,
    and downstream queries use adaptive query execution with the batch size known.
    """
    with Scratch(spark) as scratch:
        yield scratch.save(batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle; a row is new if its first and last batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def upsert_totals(
    table: Table,
    deltas: DataFrame,
    key: Sequence[str],
    run: Run,
    max_cols: Sequence[str] = (),
) -> None:
    """Add ``deltas`` to the stored totals for the same keys and upsert the result.

    Columns in ``max_cols`` take the maximum; all other non-key columns are summed.
    """
    if not table.exists():
        table.upsert(deltas, key, run)
        return
    agg_exprs = [
        (F.max if column in max_cols else F.sum)(column).cast(data_type).alias(column)
        for column, data_type in deltas.dtypes
        if column not in key
    ]
    combined = deltas.unionByName(table.lookup(deltas.select(*key)))
    with staged(combined.groupBy(*key).agg(*agg_exprs), table.spark) as updated:
        table.upsert(updated, key, run)
