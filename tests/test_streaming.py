"""Tests that streaming jobs match their SQL specifications regardless of batching or restarts."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.models.contracts import CONTRACTS
from tallyhouse.sources.reader import Sources
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.specifications import load_specification
from tallyhouse.storage.table import Table
from tallyhouse.streaming import (
    active_customers,
    changes,
    lines,
    status_history,
    totals,
)
from tallyhouse.streaming.runner import STATE_SETTINGS, TriggerConfig
from tests.made_up import generate_clean_tables, generate_dirty_tables, line
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    write_source_file,
    write_sources,
)

# Maps each specification name to its job and streaming source tables.
STREAMS = {
    "streamed_order_items": (lines.stream_order_items, ["raw_lineitem"]),
    "daily_line_checks": (lines.stream_line_checks, ["raw_lineitem"]),
    "order_totals": (totals.stream_order_totals, ["raw_orders", "raw_lineitem"]),
    "hourly_orders": (totals.stream_hourly_orders, ["raw_orders"]),
    "weekly_customers_by_region": (
        active_customers.stream_weekly_customers,
        ["raw_orders"],
    ),
    "current_orders": (changes.stream_orders_upsert, ["orders_changes"]),
    "new_offers": (changes.stream_new_offers, ["partsupp_changes"]),
    "order_status_history": (
        status_history.stream_order_status_history,
        ["orders_changes"],
    ),
}
NUM_DELIVERIES = 3


class LandingZone:
    """A landing zone of dirty source data whose streamed tables arrive in batches, out of order."""

    def __init__(self, folder: Path, streamed: list[str]):
        self.folder = folder
        self.streamed = streamed
        self.tables = generate_dirty_tables(seed=3)
        for table, rows in self.tables.items():
            (folder / f"{table}.parquet").mkdir(parents=True)
            if table not in streamed:
                write_source_file(
                    folder / f"{table}.parquet" / "all.parquet", table, rows
                )

    def deliver(self, batch_index: int) -> None:
        for table in self.streamed:
            staging_path = self.folder / f"{table}.draft"
            write_source_file(
                staging_path, table, self.tables[table][batch_index::NUM_DELIVERIES]
            )
            staging_path.rename(
                self.folder / f"{table}.parquet" / f"{batch_index}.parquet"
            )


def stop_after_next_commit(monkeypatch) -> None:
    """Inject a failure after one table commits a batch, before other tables or Spark commit it."""
    original_commit = Table.point_to
    allow_commit = iter([True])

    def commit_and_fail(*args):
        if next(allow_commit, False):
            original_commit(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Table, "point_to", commit_and_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, warehouse, monkeypatch, name
):
    job, streamed = STREAMS[name]
    landing = LandingZone(tmp_path / "landing", streamed)
    source = str(tmp_path / "landing")

    def run_stream():
        return job(spark, source, warehouse.location, TriggerConfig(max_files=1))

    landing.deliver(0)
    assert_matches_sql(run_stream(), source, load_specification(name))

    for batch_index in range(1, NUM_DELIVERIES):
        landing.deliver(batch_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stop_after_next_commit(patch)
        run_stream()
    assert_matches_sql(run_stream(), source, load_specification(name))
    assert_matches_sql(run_stream(), source, load_specification(name))


def test_stream_without_input_produces_empty_table(spark, tmp_path):
    LandingZone(tmp_path, ["raw_orders"])
    assert totals.stream_hourly_orders(spark, str(tmp_path)).count() == 0
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path, warehouse):
    landing = LandingZone(tmp_path / "landing", ["raw_orders"])
    source = str(tmp_path / "landing")
    job = partial(totals.stream_hourly_orders, spark, source, warehouse.location)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, TriggerConfig(every="100 milliseconds"))
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(NUM_DELIVERIES):
                landing.deliver(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), source, load_specification("hourly_orders"))


def test_status_versions_are_independent_of_block_size(spark, tmp_path, warehouse):
    source = write_sources(tmp_path, **generate_dirty_tables(seed=3))
    history_df = status_history.stream_order_status_history(
        spark, source, warehouse.location
    )
    changes_df = warehouse.table(status_history.STATUS_CHANGES).read().distinct()
    assert collect_sorted(
        status_history.build_status_versions(changes_df, block_size=40)
    ) == collect_sorted(history_df)


def test_streamed_fact_columns_match_contract(spark, tmp_path, warehouse):
    lines.stream_order_items(
        spark, write_sources(tmp_path, **generate_clean_tables()), warehouse.location
    )
    assert warehouse.table("fct_order_items").read().columns == list(
        CONTRACTS["fct_order_items"]
    )


def test_every_line_item_is_clean_or_quarantined_with_failed_checks(
    spark, tmp_path, warehouse
):
    line_items = [line(1), line(1, 2, l_returnflag="N"), line(9, l_linestatus="X")]
    source = write_sources(tmp_path, **generate_clean_tables(raw_lineitem=line_items))
    lines.stream_line_checks(spark, source, warehouse.location)

    clean_df = warehouse.table(lines.CLEAN_LINES).read()
    quarantined_df = warehouse.table(lines.QUARANTINED_LINES).read()
    combined_df = clean_df.union(quarantined_df.select(*SCHEMAS["raw_lineitem"]))
    assert collect_sorted(combined_df) == collect_sorted(
        Sources(spark, source)["raw_lineitem"]
    )
    assert [row.failed_checks for row in quarantined_df.collect()] == [
        [
            "raw_lineitem_l_orderkey_relationships",
            "raw_lineitem_l_linestatus_accepted_values",
        ]
    ]
