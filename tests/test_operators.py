"""Test the generic operators against brute-force reference implementations."""

from calendar import monthrange
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators import paging
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.neighbours import add_adjacent_rows
from tallyhouse.operators.rolling import (
    ALL_TIME,
    TrailingWindow,
    trailing_distinct_counts,
    trailing_sums,
)
from tallyhouse.storage.scratch import Scratch
from tallyhouse.timeline import Calendar
from tests.support import create_df, sort_rows, collect_sorted


def window_start(day: date, window: TrailingWindow) -> date:
    """Return the exclusive lower bound of the trailing window ending on ``day``."""
    if window.months:
        year, month = divmod(day.year * 12 + day.month - 1 - window.months, 12)
        return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
    return day - timedelta(window.days) if window.days else date.min


@pytest.mark.parametrize(
    "window",
    [
        TrailingWindow(days=7),
        TrailingWindow(months=1),
        TrailingWindow(months=12),
        ALL_TIME,
    ],
    ids=str,
)
def test_trailing_windows(spark, window):
    rng = Random(2)
    calendar = Calendar(date(2023, 2, 1), date(2025, 3, 15))
    boundary_dates = [
        date(2023, 1, 30),
        date(2023, 2, 28),
        date(2024, 2, 29),
        date(2025, 3, 15),
        None,
    ]
    events = [
        (
            rng.choice(["a", None]),
            boundary and boundary + timedelta(rng.randint(-2, 2)),
            value,
        )
        for boundary in boundary_dates
        for value in rng.choices([None, None, -1, 2, 3], k=8)
    ]
    expected_sums, expected_counts = [], []
    for day in (calendar.start + timedelta(offset) for offset in range(calendar.days)):
        start = window_start(day, window)
        for group in ("a", None):
            window_values = [
                value
                for key, dt, value in events
                if key == group and dt and start < dt <= day
            ]
            non_null_values = [value for value in window_values if value is not None]
            if window_values:
                expected_sums.append(
                    (day, group, sum(non_null_values) if non_null_values else None)
                )
                expected_counts.append((day, group, len(set(non_null_values))))

    df = create_df(spark, "kind string, date_day date, value bigint", *events)
    assert collect_sorted(trailing_sums(df, ["kind"], window, calendar)) == sort_rows(
        expected_sums
    )
    assert collect_sorted(
        trailing_distinct_counts(df, ["kind"], window, calendar)
    ) == sort_rows(expected_counts)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_finds_adjacent_rows_across_block_boundaries(spark, block_size):
    rng = Random(3)
    steps_by_key = {
        key: sorted(rng.sample(range(100), size)) for key, size in enumerate([1, 2, 60])
    }
    expected = [
        (key, step, prev_step, next_step)
        for key, steps in steps_by_key.items()
        for prev_step, step, next_step in zip(
            [None, *steps[:-1]], steps, [*steps[1:], None], strict=True
        )
    ]
    df = create_df(spark, "key int, step int", *(row[:2] for row in reversed(expected)))
    result_df = add_adjacent_rows(
        df, "key", ["step"], expr(f"step DIV {block_size}"), ["step"]
    )
    assert (
        collect_sorted(
            result_df.selectExpr("key", "step", "previous.step a", "next.step b")
        )
        == expected
    )


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    nodes = list(range(-100, 400))
    Random(4).shuffle(nodes)
    chain, (hub, *spokes), isolated_node = nodes[:300], nodes[300:499], nodes[499]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes * 2),
        (isolated_node, isolated_node),
    ]
    expected = [
        (node, min(component))
        for component in (chain, [hub, *spokes])
        for node in component
        if node != min(component)
    ]
    with Scratch(spark) as scratch:
        components_df = find_connected_components(
            create_df(spark, "a bigint, b bigint", *edges), scratch
        )
        assert collect_sorted(components_df) == sorted(expected)


@pytest.mark.parametrize("sorted_rows", [0, 1000], ids=["several_passes", "one_pass"])
def test_pagination_matches_global_sort_order(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(paging, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(paging, "EDGES_PER_PASS", 12)
    rng, offsets = Random(5), [0, 3, 95, 200]
    rows = [
        (rng.choice([None, *range(9)]), rng.choice(["a", "B", None]))
        for _ in range(100)
    ]
    expected = [
        (offset, position, *row)
        for offset in offsets
        for position, row in enumerate(
            sort_rows(rows)[offset : offset + 10], start=offset + 1
        )
    ]
    df = create_df(spark, "key int, text string", *rows)
    assert collect_sorted(paging.pages(df, 10, offsets)) == expected


def test_first_and_deep_pages_avoid_materialization_with_skewed_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, 100000, id) AS key")
    keys = sorted(100_000 if i % 3 == 0 else i for i in range(300_000))
    offsets = [0, 50_000, 120_000, 166_665, 299_998]
    result_df = paging.pages(df, 4, offsets)
    assert result_df.inputFiles() == []
    assert collect_sorted(result_df) == [
        (offset, position, key)
        for offset in offsets
        for position, key in enumerate(keys[offset : offset + 4], start=offset + 1)
    ]


@pytest.mark.parametrize(("size", "offsets"), [(0, [0]), (10, [-1]), (10, [])])
def test_pagination_rejects_invalid_size_or_offsets(spark, size, offsets):
    with pytest.raises(ValueError, match="a page needs"):
        paging.pages(spark.range(1), size, offsets)
