from datetime import date

import pytest

from tallyhouse.metrics.query import query_breakdowns, query_metrics
from tallyhouse.metrics.slicing import Filter, MetricRequestError, one_of, since, until
from tallyhouse.models.star import Star
from tests.made_up import generate_clean_tables, line, order
from tests.support import collect_sorted, write_sources

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> Star:
    """Star where order 2 has an unknown customer and order 3's item has no part-supplier match."""
    tables = generate_clean_tables(
        raw_orders=[
            order(1, date(2025, 1, 10)),
            order(2, date(2025, 1, 30), o_custkey=9, o_orderstatus="F"),
            order(3, date(2025, 2, 5)),
        ],
        raw_lineitem=[
            line(1, 1, 100),
            line(1, 2, 20),
            line(2, 1, 50),
            line(3, 1, 7, l_partkey=2),
        ],
    )
    return Star.open(spark, write_sources(tmp_path_factory.mktemp("metrics"), **tables))


@pytest.mark.parametrize(
    ("metric", "dimension", "grain", "message"),
    [
        ("happiness", "metric_time", "day", "unknown metric happiness"),
        ("total_revenue", "colour", "day", "unknown dimension colour"),
        (
            "total_revenue",
            "supplier__region",
            "day",
            "unknown dimension supplier__region",
        ),
        ("total_revenue", "region", "decade", "unknown grain decade"),
        ("total_revenue", "metric_time__decade", "day", "no grain decade"),
        ("total_revenue", "metric_time", "hour", "metric_time has no grain hour"),
        ("total_expense", "ship_date__hour", "day", "ship_date has no grain hour"),
        ("total_revenue", "customer__region__day", "day", "region has no grain day"),
        (
            "total_revenue",
            "supplier__supplier_region",
            "day",
            "supplier_region would count",
        ),
        (
            "total_profit",
            "ship_date",
            "day",
            "ship_date would count rows of fct_orders",
        ),
        ("weekly_customers", "region", "day", "must be grouped by metric_time"),
    ],
)
def test_invalid_requests_raise_descriptive_errors(
    star, metric, dimension, grain, message
):
    with pytest.raises(MetricRequestError, match=message):
        query_metrics(star, [metric], [dimension], grain)


def test_rejects_filter_that_causes_join_fan_out(star):
    with pytest.raises(MetricRequestError, match="would count"):
        query_metrics(
            star, ["total_revenue"], where=[one_of("supplier_nation", "NORWAY")]
        )


def test_facts_align_on_null_group_keys_and_profit_requires_both_inputs(star):
    metrics = ["total_revenue", "total_expense", "total_profit"]
    assert collect_sorted(
        query_metrics(star, metrics, ["metric_time", "customer__region"], "month")
    ) == [
        (JANUARY, "EUROPE", 120, 10, 110),
        (JANUARY, None, 50, 5, 45),
        (FEBRUARY, "EUROPE", 7, None, None),
    ]


def test_grouping_by_entity_uses_entity_key(star):
    assert collect_sorted(query_metrics(star, ["total_profit"], ["customer"])) == [
        (1, 117),
        (9, 45),
    ]


def test_null_filter_selects_rows_with_unmatched_customer(star):
    null_nation_filter = Filter("customer__nation", lambda nation: nation.isNull())
    assert collect_sorted(
        query_metrics(star, ["total_revenue"], where=[null_nation_filter])
    ) == [(50,)]


def test_filters_line_items_by_order_dimension(star):
    filters = [one_of("customer_order__order_status_label", "open")]
    assert collect_sorted(
        query_metrics(star, ["average_gross_sales"], where=filters)
    ) == [(60.0,)]


def test_query_combines_simple_and_cumulative_metrics(star):
    metrics = ["total_revenue", "cumulative_revenue_total", "monthly_customers"]
    filters = [until("metric_time", FEBRUARY)]
    assert collect_sorted(
        query_metrics(star, metrics, ["metric_time"], "month", filters)
    ) == [
        (JANUARY, 170, 120, 1),
        (FEBRUARY, 7, 170, 2),
    ]


def test_only_non_time_filters_restrict_window_input(star):
    day = date(2025, 3, 1)
    filters = [
        since("metric_time", day),
        until("metric_time", day),
        one_of("order_status_code", "O"),
    ]
    result_df = query_metrics(
        star, ["cumulative_revenue_ttm"], ["metric_time"], where=filters
    )
    assert collect_sorted(result_df) == [(day, 127)]


def test_all_time_revenue_does_not_require_time_dimension(star):
    result_df = query_metrics(star, ["cumulative_revenue_total"], ["order_status_code"])
    assert collect_sorted(result_df) == [("F", 50), ("O", 127)]


def test_all_time_revenue_without_time_dimension_uses_last_selected_day(star):
    def query_total(*filters: Filter) -> list[tuple]:
        return collect_sorted(
            query_metrics(star, ["cumulative_revenue_total"], where=filters)
        )

    assert query_total(since("metric_time", FEBRUARY)) == [(177,)]
    assert query_total(
        since("metric_time", FEBRUARY), until("metric_time", FEBRUARY)
    ) == [(170,)]


def test_all_time_revenue_excludes_orders_with_null_date(spark, tmp_path):
    tables = generate_clean_tables(raw_orders=[order(1, JANUARY), order(2, None)])
    star = Star.open(spark, write_sources(tmp_path, **tables))
    assert collect_sorted(query_metrics(star, ["cumulative_revenue_total"])) == [(100,)]


@pytest.mark.parametrize(
    "name", ["value", "amount", "copies", "customer_key", "Sales region"]
)
def test_result_columns_support_arbitrary_aliases(star, name):
    group_by = {name: "customer__region", "date_day": "metric_time__year"}
    result_df = query_metrics(star, ["total_revenue", "weekly_customers"], group_by)
    assert result_df.columns == [name, "date_day", "total_revenue", "weekly_customers"]
    assert collect_sorted(result_df) == [
        ("EUROPE", JANUARY, 127, 1),
        (None, JANUARY, 50, 1),
    ]


def test_mixed_type_breakdowns_are_cast_to_string(star):
    breakdowns = {"month": "metric_time__month", "status": "order_status_code"}
    assert collect_sorted(query_breakdowns(star, ["total_profit"], breakdowns)) == [
        ("month", "2025-01-01", 155),
        ("month", "2025-02-01", None),
        ("status", "F", 45),
        ("status", "O", 117),
    ]
