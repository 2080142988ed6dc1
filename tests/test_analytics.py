"""Validate approximate and model-based jobs against exact results or held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.analytics import customers, estimates, return_risk, supply, trends
from tallyhouse.specifications import load_specification, inline_dependencies
from tests.made_up import generate_clean_tables, generate_dirty_tables, line, order
from tests.support import create_df, collect_sorted, run_sql, write_sources


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def supplied(request, test_data) -> str:
    return str(test_data / request.param)


@pytest.fixture(scope="module", params=["sf0.1", "dirty"])
def source(request, test_data, tmp_path_factory) -> str:
    if request.param == "dirty":
        return write_sources(
            tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=4)
        )
    return str(test_data / request.param)


def run_reference_query(source: str, query: str) -> list[tuple]:
    return collect_sorted(
        run_sql(
            source, inline_dependencies("-- uses: fct_orders, dim_customers\n" + query)
        )
    )


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.1 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.95


def test_approx_active_customers_are_close_to_exact_counts(spark, source):
    actual = collect_sorted(estimates.approx_active_customers(spark, source))
    weekly = dict(
        collect_sorted(run_sql(source, load_specification("weekly_customers")))
    )
    monthly = dict(
        collect_sorted(run_sql(source, load_specification("monthly_customers")))
    )
    monthly = {day: count for day, count in monthly.items() if count}
    assert_close_counts({day: n for day, _, n in actual}, monthly)
    assert_close_counts(
        {day: n for day, n, _ in actual}, {d: weekly.get(d, 0) for d in monthly}
    )


def test_stored_sketches_roll_up_to_every_grain(spark, source, warehouse):
    actual_df = estimates.approx_customers_by_grain(spark, source, warehouse.location)
    exact = run_reference_query(
        source,
        """
        SELECT grain, date_trunc(grain, order_date)::DATE, region, count(DISTINCT customer_key)
        FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM fct_orders)
        JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL GROUP BY ALL
        """,
    )
    assert_close_counts(
        {r[:3]: r[3] for r in collect_sorted(actual_df)}, {r[:3]: r[3] for r in exact}
    )
    assert all(
        estimates.DAILY_CUSTOMER_SKETCHES in file for file in actual_df.inputFiles()
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    actual = collect_sorted(estimates.approx_order_value_quantiles(spark, source))
    exact = run_reference_query(
        source,
        """
        SELECT year(order_date), market_segment, count(*), list_sort(list(gross_item_sales_amount))
        FROM fct_orders LEFT JOIN dim_customers USING (customer_key)
        WHERE gross_item_sales_amount IS NOT NULL GROUP BY ALL
        """,
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for row, (*_, count, revenues) in zip(actual, exact, strict=True):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(revenues, value) + 1
            max_rank = bisect_right(revenues, value)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_dominant_keys_include_heavy_hitters_and_exclude_rare_keys(spark, source):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_dominant_keys(spark, source))
    }
    exact = run_reference_query(
        source,
        """
        SELECT entity, key, count(*), (sum(count(*)) OVER (PARTITION BY entity))::BIGINT FROM (
            SELECT 'supplier' AS entity, l_suppkey AS key FROM raw_lineitem
            UNION ALL SELECT 'product', l_partkey FROM raw_lineitem
            UNION ALL SELECT 'customer', o_custkey FROM raw_orders
        ) WHERE key IS NOT NULL GROUP BY entity, key
        """,
    )
    assert actual.keys() <= {row[:2] for row in exact}
    for entity, key, count, total in exact:
        if (entity, key) in actual:
            assert count >= 0.005 * total
            assert actual[entity, key] == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 6100 THEN -2 ELSE id END"
    keys_df = spark.range(600_000, numPartitions=12).selectExpr(
        "'x' entity", f"{key_expr} entity_key"
    )
    actual = collect_sorted(estimates.find_heavy_hitters(keys_df))
    assert actual == [
        ("x", key, pytest.approx(6000, abs=600), 600_000) for key in (-2, -1)
    ]


def test_sourcing_groups_match_supplier_connected_components(spark, source):
    offers = run_sql(source, load_specification("int_part_suppliers_v2"))
    pairs = collect_sorted(offers.select(["part_key", "supplier_key"]))
    groups, supplier_by_part = {supplier: {supplier} for _, supplier in pairs}, dict(
        pairs
    )
    for part, supplier in pairs:
        if supplier_by_part[part] not in groups[supplier]:
            merged = groups[supplier] | groups[supplier_by_part[part]]
            groups |= dict.fromkeys(merged, merged)
    assert collect_sorted(supply.supplier_sourcing_groups(spark, source)) == sorted(
        (
            supplier,
            min(group),
            len(group),
            sum(part_supplier in group for part_supplier in supplier_by_part.values()),
        )
        for supplier, group in groups.items()
    )


def test_forecast_beats_mean_and_seasonal_naive_baselines(spark, supplied):
    monthly = run_reference_query(
        supplied,
        """
        SELECT region, date_trunc('month', order_date)::DATE, sum(gross_item_sales_amount)
        FROM fct_orders JOIN dim_customers USING (customer_key)
        WHERE order_date IS NOT NULL GROUP BY ALL
        """,
    )
    revenue = {(region, month): float(total or 0) for region, month, total in monthly}
    errors = np.zeros(3)
    for region, month, actual, forecast in collect_sorted(
        trends.revenue_forecast(spark, supplied)
    ):
        assert float(actual) == revenue.get((region, month), 0)
        history = [
            v for (r, m), v in revenue.items() if r == region and m < date(2025, 5, 1)
        ]
        last_year = revenue.get((region, month.replace(year=2024)), 0)
        errors += abs(np.array([forecast, np.mean(history), last_year]) - float(actual))
    assert errors[0] < min(errors[1:])


MONTHLY_SCHEMA = "region string, order_month date, revenue double, orders bigint"


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def expected_revenue(region: str | None, month: date) -> float:
        return (
            (3 if region else 1)
            * 2.0 ** (month.year + month.month / 12 - 2020)
            * month.month
        )

    months = [date(year, month, 1) for year in (2021, 2022) for month in range(1, 13)]
    history = [
        (region, month, expected_revenue(region, month), 7)
        for region in ("A", None)
        for month in months
    ]
    future = [
        ("A", date(2023, 1, 1), 1e9, 1),
        ("B", date(2023, 2, 1), 1e9, 1),
        ("A", None, 1e9, 1),
    ]
    actual = collect_sorted(
        trends.forecast(
            create_df(spark, MONTHLY_SCHEMA, *history, *future), date(2023, 1, 1), 3
        )
    )
    assert len(actual) == 6
    assert [row[2] for row in actual] == pytest.approx(
        [expected_revenue(*row[:2]) for row in actual]
    )


@pytest.mark.parametrize(("revenue", "expected"), [(8.0, 8), (-8.0, 0), (None, 0)])
def test_forecast_from_a_single_month(spark, revenue, expected):
    history_df = create_df(spark, MONTHLY_SCHEMA, ("A", date(2022, 5, 1), revenue, 3))
    forecast_month = date(2023, 1, 1)
    assert collect_sorted(trends.forecast(history_df, forecast_month, 1)) == [
        ("A", forecast_month, pytest.approx(expected))
    ]


def test_forecast_weights_month_older_than_five_years_by_order_count(spark):
    flat_history = [("A", date(year, 1, 1), 100.0, 100_000) for year in (2021, 2022)]

    def forecast_with_old_month(orders: int) -> float:
        history_df = create_df(
            spark, MONTHLY_SCHEMA, ("A", date(2012, 1, 1), 10.0, orders), *flat_history
        )
        return collect_sorted(trends.forecast(history_df, date(2023, 1, 1), 1))[0][2]

    assert 100 < forecast_with_old_month(orders=1) < 100.1
    assert forecast_with_old_month(orders=10_000) > 120


def test_return_risk_meets_auc_and_calibration_thresholds_on_held_out_data(
    spark, supplied
):
    scores = return_risk.return_risk_model(spark, supplied).toPandas()
    held_out = run_reference_query(
        supplied, "SELECT l_orderkey FROM raw_lineitem WHERE year(l_shipdate) > 2024"
    )
    assert len(scores) == len(held_out)
    assert scores.return_probability.between(0, 1).all()

    labelled = scores.dropna(subset="is_returned")
    is_returned = labelled.is_returned.astype(bool)
    ranks = labelled.return_probability.rank()
    auc = (ranks[is_returned].mean() - (is_returned.sum() + 1) / 2) / (
        ~is_returned
    ).sum()
    assert auc >= 0.7
    assert labelled.return_probability.mean() == pytest.approx(
        is_returned.mean(), abs=0.03
    )


def test_return_risk_scores_each_dirty_line_item_once_without_training_data(
    spark, tmp_path
):
    recent_shipment = {"l_shipdate": date(2025, 6, 1)}
    lines = [
        recent_shipment,
        line(1, **recent_shipment),
        line(1, **recent_shipment),
        line(2, l_partkey=9, **recent_shipment),
    ]
    parts = [
        {"p_partkey": 1, "p_type": part_type}
        for part_type in ("LIGHT GLASS", "HEAVY IRON", None)
    ]
    source = write_sources(
        tmp_path, **generate_clean_tables(raw_lineitem=lines, raw_part=parts)
    )
    prior_probability = pytest.approx(0.5)
    assert collect_sorted(return_risk.return_risk_model(spark, source)) == [
        (1, 1, False, prior_probability),
        (1, 1, False, prior_probability),
        (2, 1, False, prior_probability),
        (None, None, None, prior_probability),
    ]


def test_segments_explain_most_of_the_variance(spark, supplied):
    actual = collect_sorted(customers.customer_segments(spark, supplied))
    assert [row[:4] for row in actual] == run_reference_query(
        supplied,
        """
        SELECT o_custkey, greatest(DATE '2025-11-20' - max(o_orderdate), 0), count(*),
            coalesce(sum(o_totalprice), 0)
        FROM raw_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
        """,
    )
    _, recency, frequency, monetary, segments = np.array(actual, dtype=float).T
    features = np.column_stack(
        [np.log1p(recency), np.log(frequency), np.log1p(monetary.clip(0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segments == segment] for segment in range(1, 6)]
    within_cluster_sse = sum(
        ((points - points.mean(axis=0)) ** 2).sum() for points in clusters
    )
    assert set(segments) == {1, 2, 3, 4, 5}
    assert within_cluster_sse <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("alike", [0, 3])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, alike):
    future_date = date(2026, 1, 1)
    orders = [
        order(key, future_date, o_custkey=key, o_totalprice=None)
        for key in range(alike)
    ]
    actual_df = customers.customer_segments(
        spark, write_sources(tmp_path, raw_orders=orders)
    )
    assert collect_sorted(actual_df) == [
        (key, 0, 1, Decimal(0), 1) for key in range(alike)
    ]
