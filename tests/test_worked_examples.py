"""Small test cases with hand-calculated results, independent of the jobs' SQL specifications."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics import customers, dashboards, supply, trends
from tallyhouse.loads import offer_history, snapshot
from tallyhouse.quality import audits, reconciliation, shipping_rules
from tallyhouse.streaming import (
    active_customers,
    changes,
    lines,
    status_history,
    totals,
)
from tests.made_up import generate_clean_tables, line, offer, order
from tests.support import collect_sorted, write_sources

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)


def november(day: int, hour: int | None = None) -> date:
    return date(2025, 11, day) if hour is None else datetime(2025, 11, day, hour)


def build_change_log(*entries: tuple[str, dict]) -> list[dict]:
    """Build CDC records for the first load, one day apart starting on November 21."""
    return [
        {
            "change_id": index,
            "load_no": 1,
            "op": op,
            "loaded_at": november(21 + index, 0),
            **row,
        }
        for index, (op, row) in enumerate(entries)
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a job on the clean tables, with optional table overrides.

    The helper collects the requested columns (all by default) as sorted rows.
    """

    def run_job(job, *columns: str, **overrides) -> list[tuple]:
        source = write_sources(tmp_path, **generate_clean_tables(**overrides))
        return collect_sorted(job(spark, source).select(*columns or "*"))

    return run_job


def test_order_totals_audit_tolerates_one_cent_per_line_item(result):
    order_totals = {1: "200.02", 2: "100.02", 3: "5", 4: "100"}
    assert result(
        audits.audit_order_totals,
        *("order_key", "lines_net", "problem"),
        raw_orders=[
            order(key, None, o_totalprice=Decimal(total))
            for key, total in order_totals.items()
        ],
        raw_lineitem=[line(1), line(1, 2), line(2), line(4), line(4, 2, l_tax=None)],
    ) == [(2, 100, "different"), (3, None, "no_lines"), (4, 100, "incomplete")]


def test_quiet_hours_audit_counts_hours_without_orders(result):
    orders = [order(hour, None, o_ordertime=november(19, hour)) for hour in (9, 9, 23)]
    daily_rows = result(audits.audit_quiet_hours, raw_orders=orders)
    assert daily_rows[-2:] == [(november(18), 0, 24), (november(19), 3, 22)]


def test_arrival_delays_audit_groups_orders_by_delay(result):
    orders = [order(1, november(20))] * 3 + [order(2, november(15)), order(3, None)]
    assert result(audits.audit_arrival_delays, raw_orders=orders) == [
        (0, 3, 300, 0.75),
        (5, 1, 100, 1.0),
    ]


def test_open_order_growth_compares_to_previous_calendar_month(result):
    order_dates = {1: JANUARY, 2: FEBRUARY, 3: FEBRUARY, 4: APRIL, 5: date(2024, 4, 9)}
    orders = [
        *map(order, order_dates, order_dates.values()),
        order(6, APRIL, o_orderstatus="F"),
    ]
    assert result(
        dashboards.active_orders_trend,
        raw_orders=orders,
        raw_lineitem=list(map(line, range(1, 7))),
    ) == [
        (date(2024, 4, 1), 1, 1, 1, None, None),
        (JANUARY, 1, 1, 2, None, None),
        (FEBRUARY, 2, 2, 4, 2.0, None),
        (APRIL, 2, 1, 5, None, 1.0),
    ]


def test_customer_counts_as_new_only_in_first_month(result):
    unknown_customer_order = order(3, FEBRUARY, o_custkey=9, o_orderpriority="1-URGENT")
    assert result(
        dashboards.business_pulse,
        raw_orders=[order(1, JANUARY), order(2, FEBRUARY), unknown_customer_order],
        raw_lineitem=[line(1), line(2), line(3, price=7)],
    ) == [
        (JANUARY, False, "EUROPE", 1, 0, 100, 1, 1),
        (JANUARY, True, None, 1, 0, 100, 1, 1),
        (FEBRUARY, False, "EUROPE", 1, 0, 100, 1, 0),
        (FEBRUARY, False, None, 1, 1, 7, 1, 1),
        (FEBRUARY, True, None, 2, 1, 107, 2, 1),
    ]


def test_best_supplier_must_have_stock(result):
    offers = [
        offer(1, 1, cost=2) | {"ps_availqty": 0},
        offer(1, 2, cost=3) | {"ps_availqty": 10},
    ]
    assert result(supply.inventory_position, raw_partsupp=offers) == [
        (1, 2, 1, 10, 30, 2, 3)
    ]


def test_delivery_timeliness_reports_late_rate_and_p90(result):
    ship_fields = {
        "l_shipdate": november(1),
        "l_commitdate": november(9),
        "l_shipmode": "AIR",
    }
    items = [
        line(1, days, l_receiptdate=november(1 + days), **ship_fields)
        for days in range(1, 11)
    ]
    assert result(
        supply.delivery_timeliness, raw_lineitem=[*items, line(2, **ship_fields)]
    ) == [(1, "AIR", 10, 2, 0.2, 5.5, 9)]


def test_tier_migration_excludes_customers_with_unchanged_tier(result):
    change_log = build_change_log(
        ("I", order(3, None, o_totalprice=Decimal(200_000))),
        ("I", order(4, None, o_custkey=2)),
    )
    assert result(
        customers.tier_migration,
        raw_orders=[order(1, None), order(2, None, o_custkey=2)],
        orders_changes=change_log,
    ) == [(1, "tier1", "tier4", 100, 200_100)]


def test_order_growth_fit_detects_yearly_doubling(result):
    years = [2021, 2022, 2022, 2023, 2023, 2023, 2023]
    assert result(
        trends.order_growth_fit,
        raw_orders=[order(key, date(year, 1, 5)) for key, year in enumerate(years)],
        raw_lineitem=list(map(line, range(len(years)))),
    ) == [("EUROPE", 3, pytest.approx(0.5), pytest.approx(2))]


def test_order_stays_valid_until_snapshot_detects_delete(result):
    open_order = order(1, november(19))
    assert result(
        snapshot.orders_point_in_time,
        raw_orders=[open_order],
        orders_changes=build_change_log(("D", open_order)),
    ) == [(november(day), "O", 1, 100) for day in range(19, 28)]


def test_margin_uses_supply_cost_as_of_order_time(result):
    order_times = {1: november(1, 0), 2: november(21, 0), 3: None}
    assert result(
        offer_history.margin_at_historical_cost,
        raw_orders=[
            order(key, None, o_ordertime=ts) for key, ts in order_times.items()
        ],
        raw_lineitem=[line(1), line(2), line(3), line(1, 2, l_suppkey=2)],
        partsupp_changes=build_change_log(("U", offer(1, 1, cost=8))),
    ) == [(1, 3, 2, 200, 2 * 5 + 2 * 8, 174), (2, 1, 0, None, None, None)]


def test_each_shipping_rule_reports_one_violation(result):
    assert result(
        shipping_rules.rule_offenders,
        raw_orders=[
            order(1, november(5), o_ordertime=november(4, 23)),
            order(2, november(5), o_orderstatus="F"),
        ],
        raw_lineitem=[
            line(1, 1, l_shipdate=november(4)),
            line(1, 2, l_shipdate=november(7), l_receiptdate=november(6)),
            *[
                line(
                    2,
                    1,
                    l_linestatus="O",
                    l_shipdate=november(5),
                    l_receiptdate=november(5),
                )
            ]
            * 2,
        ],
    ) == [
        ("fulfilled_with_open_lines", "error", 2, None),
        ("ship_not_after_receipt", "error", 1, 2),
        ("shipped_before_order", "error", 1, 1),
        ("time_on_order_date", "warn", 1, None),
    ]


def test_line_items_without_offer_cause_mart_reconciliation_mismatches(result):
    line_items = [line(1), line(1, 2, 7, l_partkey=2), line(2, l_partkey=2)]
    assert result(reconciliation.reconcile_marts, raw_lineitem=line_items) == [
        ("customer_orders", "1", 1, 2, "different"),
        ("returns", "2025-01-01", 0, 0, "equal"),
        ("returns", "2025-02-01", None, 0, "one_sided"),
        ("revenue", "2025-01-01", 100, 107, "different"),
        ("revenue", "2025-02-01", None, 100, "one_sided"),
        ("supplier_cost", "1", 10, 10, "equal"),
    ]


def test_streamed_line_items_are_priced(result):
    taxed_line = line(2, price=200, l_discount=Decimal("0.10"), l_tax=Decimal("0.05"))
    columns = ("order_key", "order_date", "supplier_cost", "net_item_sales_amount")
    actual = result(
        lines.stream_order_items, *columns, raw_lineitem=[taxed_line, line(9)]
    )
    assert actual == [(2, FEBRUARY, 5, 189)]


def test_streamed_line_item_with_two_errors_is_quarantined_once(result):
    line_items = [line(1), line(1, 2, l_returnflag="N"), line(9, l_partkey=9)]
    columns = (
        "line_count",
        "unknown_orders",
        "unknown_parts",
        "flag_warnings",
        "quarantined",
    )
    assert result(lines.stream_line_checks, *columns, raw_lineitem=line_items) == [
        (3, 1, 1, 1, 1)
    ]


def test_streamed_order_totals_deduplicate_line_items(result):
    line_items = [line(1), line(1), line(1, 2, 7, l_returnflag="R"), line(9)]
    assert result(totals.stream_order_totals, raw_lineitem=line_items) == [
        (1, JANUARY, 2, 1, 107)
    ]


def test_order_is_late_when_delay_exceeds_one_day(result):
    orders = [
        order(1, None, o_ordertime=november(19, 12), o_orderpriority="2-HIGH"),
        order(2, None, o_ordertime=datetime(2025, 11, 19, 11, 59)),
    ]
    assert result(totals.stream_hourly_orders, raw_orders=orders) == [
        (november(19, 11), 1, 0, 1, 100),
        (november(19, 12), 1, 1, 0, 100),
    ]


def test_customer_stays_active_for_seven_days(result):
    orders = [
        order(1, november(1)),
        order(2, november(2)),
        order(3, november(8), o_custkey=2),
    ]
    assert result(active_customers.stream_weekly_customers, raw_orders=orders) == [
        (november(day), "EUROPE", 2 if day == 8 else 1) for day in range(1, 15)
    ]


def test_streaming_upsert_applies_latest_change_per_order(result):
    change_log = build_change_log(
        ("D", order(1, None)),
        ("D", order(2, None)),
        ("I", order(1, APRIL, o_orderstatus="F")),
    )
    columns = ("order_key", "status_code", "order_date")
    actual = result(
        changes.stream_orders_upsert, *columns, orders_changes=change_log[::-1]
    )
    assert actual == [(1, "F", APRIL)]


def test_new_offer_retains_initial_cost(result):
    change_log = build_change_log(
        ("I", offer(2, 1, cost=7)), ("U", offer(2, 1, cost=9)), ("U", offer(1, 1))
    )
    columns = ("part_key", "supplier_key", "cost")
    assert result(changes.stream_new_offers, *columns, partsupp_changes=change_log) == [
        (2, 1, 7)
    ]


def test_version_closes_only_on_status_change_or_delete(result):
    open_order = order(1, None)
    fulfilled_order = order(1, None, o_orderstatus="F")
    change_log = build_change_log(
        ("I", open_order),
        ("U", open_order),
        ("U", fulfilled_order),
        ("D", fulfilled_order),
    )
    assert result(
        status_history.stream_order_status_history, orders_changes=change_log
    ) == [
        (0, 1, "O", november(21, 0), november(23, 0), False),
        (2, 1, "F", november(23, 0), november(24, 0), True),
    ]
