from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.loads.snapshot import REJECTS, snapshot_orders
from tallyhouse.models.star import Star
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tests.made_up import generate_clean_tables, line, order
from tests.support import collect_sorted, write_sources


def january(day: int) -> date:
    return date(2025, 1, day)


def midnight(day: int) -> datetime:
    return datetime(2025, 1, day)


@pytest.fixture
def state(spark, tmp_path):
    """Return a factory that writes source tables to a new directory and opens a Star on them."""
    source_dirs = (tmp_path / f"state_{index}" for index in count())
    return lambda **tables: Star.open(
        spark, write_sources(next(source_dirs), **generate_clean_tables(**tables))
    )


@pytest.fixture
def sales(state):
    """Return a Star factory for (order key, date) pairs, with one line item per key at ``price``."""

    def create_star(price: int, *orders: tuple) -> Star:
        line_items = [line(key, price=price) for key in dict(orders)]
        return state(
            raw_orders=[order(key, day) for key, day in orders], raw_lineitem=line_items
        )

    return create_star


@pytest.fixture
def take_snapshot(state, warehouse):
    """Snapshot orders at the start of a day; return each version's key, number and validity period."""

    def run_snapshot(day: int, *orders: dict, **options) -> list[tuple]:
        raw_orders_df = state(raw_orders=orders)["raw_orders"]
        history_df = snapshot_orders(
            raw_orders_df, warehouse, midnight(day), **options
        ).read()
        return collect_sorted(
            history_df.select("o_orderkey", "version_no", "valid_from", "valid_to")
        )

    return run_snapshot


def test_snapshot_tracks_date_changes_and_deletes_but_ignores_status(take_snapshot):
    take_snapshot(2, *(order(key, january(1)) for key in (1, 2, 3)))
    updated_orders = [
        order(1, january(5)),
        order(2, january(1), o_orderstatus="F"),
        order(4, january(6)),
    ]
    expected = [
        (1, 1, midnight(1), midnight(5)),
        (1, 2, midnight(5), None),
        (2, 1, midnight(1), None),
        (3, 1, midnight(1), midnight(10)),
        (4, 1, midnight(6), None),
    ]
    assert [take_snapshot(day, *updated_orders) for day in (10, 10, 11)] == [
        expected
    ] * 3


def test_snapshot_tracks_status_changes_when_updated_at_is_load_time(take_snapshot):
    for day, status in ((2, "O"), (9, "F")):
        loaded_order = order(
            1, january(1), o_orderstatus=status, loaded_at=midnight(day)
        )
        versions = take_snapshot(day, loaded_order, updated_at="loaded_at")
    assert versions == [(1, 1, midnight(2), midnight(9)), (1, 2, midnight(9), None)]


def test_snapshot_does_not_read_or_rewrite_superseded_versions(
    take_snapshot, state, warehouse
):
    for day in (1, 2):
        take_snapshot(day, order(1, january(day)))
    files = warehouse.table("orders_snapshot").read().inputFiles()
    (superseded_file,) = (
        Path(file.removeprefix("file:")) for file in files if "=none" not in file
    )
    original_bytes = superseded_file.read_bytes()
    # Corrupt the file so that any run that reads it fails.
    superseded_file.write_bytes(b"x" * len(original_bytes))
    snapshot_orders(
        state(raw_orders=[order(1, january(3))])["raw_orders"], warehouse, midnight(3)
    )
    superseded_file.write_bytes(original_bytes)
    assert [row[1] for row in take_snapshot(4, order(1, january(3)))] == [1, 2, 3]


def test_validity_periods_do_not_overlap(take_snapshot):
    take_snapshot(2, order(1, january(1)), order(2, january(20)))
    take_snapshot(10)
    assert take_snapshot(15, order(1, january(1))) == [
        (1, 1, midnight(1), midnight(10)),
        (1, 2, midnight(10), None),
        (2, 1, midnight(20), midnight(20)),
    ]


def test_deleted_orders_stay_current_when_close_deleted_is_false(take_snapshot):
    initial_versions = take_snapshot(2, order(1, january(1)))
    assert take_snapshot(10, close_deleted=False) == initial_versions


def test_invalid_orders_are_rejected_without_changing_history(take_snapshot, warehouse):
    initial_versions = take_snapshot(2, order(1, january(1)), order(2, january(1)))
    invalid_orders = [
        order(1, january(5)),
        order(1, january(5)),
        order(2, None),
        order(None, january(5)),
    ]
    assert take_snapshot(10, *invalid_orders) == initial_versions
    assert collect_sorted(
        warehouse.table(REJECTS).read().select("o_orderkey", "reason")
    ) == [
        (1, "repeated_key"),
        (1, "repeated_key"),
        (2, "undated"),
        (None, "null_key"),
    ]


def test_superseded_version_preserves_id_and_order_columns(take_snapshot, warehouse):
    history_table = warehouse.table("orders_snapshot")
    columns = [*RAW_SCHEMAS["raw_orders"], "version_id"]
    take_snapshot(2, order(1, january(1), o_comment="first"))
    initial_versions = collect_sorted(history_table.read().select(columns))
    take_snapshot(10, order(1, january(5), o_comment="second"))
    assert (
        collect_sorted(history_table.read().where("version_no = 1").select(columns))
        == initial_versions
    )
