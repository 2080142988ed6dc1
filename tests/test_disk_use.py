"""Tests for job shuffles, writes and disk usage."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from tallyhouse.models import jobs
from tallyhouse.models.star import TABLES, Star
from tallyhouse.plans import build, catalog
from tallyhouse.quality.dropped_lines import dropped_lines
from tallyhouse.storage.files import ManagedFolder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.lines import stream_order_items
from tests.made_up import generate_clean_tables, line, offer, order
from tests.support import (
    final_plan,
    create_df,
    sort_rows,
    collect_sorted,
    settings,
    write_sources,
)

MONTHS = [date(2025, month, 1) for month in (1, 2, 3)]


@pytest.fixture
def source(tmp_path) -> str:
    """Source tables with one single-item order per month. Load 1 updates the last item's price."""
    tables = generate_clean_tables(
        raw_orders=[order(day.month, day) for day in MONTHS],
        raw_lineitem=[line(day.month) for day in MONTHS],
        lineitem_changes=[line(3, price=7) | {"change_id": 1, "load_no": 1, "op": "U"}],
    )
    return write_sources(tmp_path / "source", **tables)


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture each DataFrame written to Parquet, keyed by path, with auto-broadcast disabled."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options) -> None:
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield dfs_by_path


def flatten_plan(plan) -> list:
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in flatten_plan(children.apply(i))
        ),
    ]


def get_operator_columns(df, operator: str = "Exchange") -> list[set[str]]:
    """Return the output columns of each matching physical plan operator (shuffles by default)."""
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    outputs = (
        node.output().toString()
        for node in flatten_plan(plan)
        if node.nodeName() == operator
    )
    return [set(re.findall(r"(\w+)#", output)) for output in outputs]


def assert_lines_shuffled_before_pricing(writes, table: str, shuffles: int) -> None:
    (table_df,) = (df for path, df in writes.items() if f"/{table}/" in path)
    assert (
        sum("ship_mode" in columns for columns in get_operator_columns(table_df))
        == shuffles
    )
    for columns in get_operator_columns(table_df) + get_operator_columns(
        table_df, "Sort"
    ):
        assert not columns & {"order_item_key", "base_price", "net_item_sales_amount"}


def test_replay_reports_totals_per_run_and_removes_superseded_data(
    spark, source, monkeypatch
):
    temp_warehouse = Warehouse(spark)
    monkeypatch.setattr(build, "Warehouse", lambda *_: temp_warehouse)
    totals_df = build.replay_refreshes(spark, source, last_load=1)
    revenue_df = totals_df.groupBy("run_no").sum("gross_revenue")
    assert collect_sorted(revenue_df) == [(0, 300), (1, 207)]
    assert [
        folder
        for name in TABLES
        for folder in temp_warehouse.table(name).unused_folders()
    ] == []


def test_cleanup_does_not_delete_from_user_supplied_location(
    spark, warehouse, tmp_path
):
    for version in (1, 2):
        warehouse.replace("things", create_df(spark, "n int", (version,)))
    warehouse.discard_superseded(["things"])
    (superseded_path,) = warehouse.table("things").unused_folders()
    managed_folder = ManagedFolder(spark, str(tmp_path))
    for external_path in (superseded_path, f"{managed_folder.absolute()}/../warehouse"):
        with pytest.raises(ValueError, match="not inside"):
            managed_folder.remove_inside(external_path)


def test_tables_use_zstd_compression(spark, warehouse):
    (file,) = warehouse.replace("things", spark.range(1, numPartitions=1)).inputFiles()
    metadata = pq.read_metadata(Path(file.removeprefix("file:")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_build_shuffles_each_stored_line_item_once_before_pricing(
    spark, source, writes
):
    summary_df = build.build_warehouse(spark, source).where("model = 'fct_order_items'")
    assert collect_sorted(summary_df) == [("fct_order_items", 3, 300)]
    assert_lines_shuffled_before_pricing(writes, "int_order_items", shuffles=2)
    assert_lines_shuffled_before_pricing(
        writes, "fct_order_items", shuffles=len(MONTHS)
    )
    (fact_df,) = (df for path, df in writes.items() if "/fct_order_items/" in path)
    assert "REBALANCE" not in final_plan(fact_df)


@pytest.mark.parametrize("days", [[], [None, *MONTHS, date(2026, 1, 1)]])
def test_partition_ranges_cover_each_row_exactly_once(spark, warehouse, days):
    table = warehouse.table("fct_orders")
    rows = list(enumerate(days))
    table.replace(create_df(spark, "order_key bigint, order_date date", *rows))
    range_dfs = table.read_spans(2)
    assert len(range_dfs) == (2 if days else 1)
    assert sorted(row for df in range_dfs for row in collect_sorted(df)) == rows


def test_finds_few_dropped_lines_without_shuffling_valid_lines(spark, tmp_path):
    keys = range(5000)
    orphans = [line(-1), line(None), line(1, l_partkey=-1), line(2, l_suppkey=None)]
    tables = generate_clean_tables(
        raw_orders=[order(key, None) for key in keys],
        raw_part=[{"p_partkey": key} for key in keys],
        raw_partsupp=[offer(key, 1) for key in keys],
        raw_lineitem=[*map(line, keys), *orphans],
    )
    star = Star.open(spark, write_sources(tmp_path, **tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        dropped_df = dropped_lines(star)
        full_row_shuffles = [
            columns
            for columns in get_operator_columns(dropped_df)
            if "l_comment" in columns
        ]
    assert len(full_row_shuffles) <= 2 and all(
        "has_order" in columns for columns in full_row_shuffles
    )
    assert collect_sorted(dropped_df.select("l_orderkey", "reason")) == [
        (-1, "no_order"),
        (1, "no_product"),
        (2, "no_supplier"),
        (None, "no_order"),
    ]


def assert_lines_filtered_before_applying_changes(writes) -> None:
    """Assert that line items are filtered by order before the anti join removes changed ones."""
    plans = (df._jdf.queryExecution().optimizedPlan() for df in writes.values())
    (anti_join,) = (
        node
        for plan in plans
        for node in flatten_plan(plan)
        if re.match("Join LeftAnti.*l_linenumber", node.simpleString(100))
    )
    assert "Join LeftSemi" in anti_join.left().toString()


def test_catalog_publish_shuffles_line_items_before_pricing(spark, source, writes):
    data_dictionary_df = catalog.publish_catalog(spark, source, schema="lean")
    key_stats_df = data_dictionary_df.where(
        "table_name = 'fct_order_items' AND column_name = 'order_item_key'"
    )
    assert collect_sorted(key_stats_df.select("row_count", "null_count")) == [(3, 0)]
    assert_lines_shuffled_before_pricing(writes, "fct_order_items", shuffles=3)


def test_standalone_fact_job_shuffles_line_items_before_pricing(spark, source, writes):
    stored_df = jobs.fct_order_items(spark, source)
    assert collect_sorted(stored_df) == collect_sorted(
        Star.open(spark, source)["fct_order_items"]
    )
    assert_lines_shuffled_before_pricing(writes, "fct_order_items", shuffles=3)


@pytest.mark.parametrize("name", ["fct_orders", "unpartitioned"])
def test_upsert_deletes_outdated_rows_by_predicate(spark, warehouse, name):
    january, february, march = MONTHS
    table = warehouse.table(name)
    schema = "order_key bigint, part int, order_date date"
    unchanged = [
        (1, 2, january),
        (2, 1, january),
        (2, 1, january),
        (3, 1, None),
        (None, 2, january),
    ]
    replaced = [(1, 1, january), (1, None, None), (None, 1, january)]
    table.replace(
        create_df(spark, schema, *unchanged, *replaced, (2, 1, february), (3, 1, march))
    )
    updates = [
        (1, 1, march),
        (1, None, march),
        (4, 1, march),
        (4, 1, march),
        (None, 1, march),
    ]
    is_outdated = col("order_date") >= february
    for rows in (updates, updates, []):
        table.upsert(
            create_df(spark, schema, *rows), ["order_key", "part"], outdated=is_outdated
        )
        assert collect_sorted(table.read()) == sort_rows(unchanged + rows)


def test_streaming_shuffles_line_items_before_pricing(spark, source, writes):
    assert stream_order_items(spark, source).count() == 3
    assert_lines_shuffled_before_pricing(writes, "fct_order_items", shuffles=3)
