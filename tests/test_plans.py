import sys
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.analytics.dashboards import business_pulse
from tallyhouse.metrics.reports import trade_between_regions, weekly_customers
from tallyhouse.models.jobs import int_part_suppliers_v1
from tallyhouse.models.star import MODELS, TABLES
from tallyhouse.operators.schemas import SchemaError
from tallyhouse.plans.build import refresh_warehouse
from tallyhouse.plans.catalog import MARTS, publish_catalog
from tallyhouse.plans.checked_build import LINEAGE, CheckedBuild, run_checked_build
from tallyhouse.plans.outcomes import needs_retry
from tallyhouse.quality.checks import ERROR, WARN, NonNegative, NotNull, Relationship
from tallyhouse.quality.failures import CENTRAL_TABLE, HISTORY_TABLE
from tallyhouse.quality.report import aggregate_checks_report, core_checks_report
from tallyhouse.quality.suites import AGGREGATE_CHECKS, ALL_CHECKS
from tallyhouse.sources.reader import Sources
from tallyhouse.specifications import load_specification
from tallyhouse.storage.scratch import Scratch
from tallyhouse.timeline import EXTRACTED_AT, EXTRACTED_ON
from tests.made_up import generate_clean_tables, generate_dirty_tables, order
from tests.support import (
    assert_matches_sql,
    failing,
    collect_sorted,
    run_sql,
    write_source_file,
    write_sources,
)

NEGATIVE_ORDERS = [
    order(key, date(2025, 1, 1), o_totalprice=Decimal(-1)) for key in (1, 2)
]


def create_sources(spark, source_dir, **overrides) -> Sources:
    return Sources(
        spark, write_sources(source_dir, **generate_clean_tables(**overrides))
    )


def break_model(monkeypatch, name, inject_fault) -> None:
    model = MODELS[name]
    faulty_model = replace(
        model, derive=lambda *inputs: inject_fault(model.derive(*inputs))
    )
    monkeypatch.setitem(MODELS, name, faulty_model)


def test_built_tables_and_derived_reports_match_sql_specifications(
    spark, tmp_path, warehouse, monkeypatch
):
    source = write_sources(tmp_path, **generate_dirty_tables(seed=2))
    refresh_warehouse(
        Sources(spark, source), warehouse, EXTRACTED_ON, full_refresh=True
    )
    for name in TABLES.keys() - {"time_spine_hourly", "time_spine_daily"}:
        assert_matches_sql(
            warehouse.table(name).read(), source, load_specification(name)
        )
    assert (
        spark.table("fct_orders").count()
        == warehouse.table("fct_orders").read().count()
    )

    missing_source = str(tmp_path / "nowhere")
    monkeypatch.delattr(Scratch, "save")
    check_reports = core_checks_report, aggregate_checks_report
    for report in (
        trade_between_regions,
        weekly_customers,
        business_pulse,
        *check_reports,
    ):
        result_df = report(spark, missing_source, built=warehouse.location)
        assert_matches_sql(result_df, source, load_specification(report.__name__))


def test_refresh_interrupted_between_models_resumes_with_same_result(
    spark, tmp_path, warehouse, monkeypatch
):
    refresh_warehouse(
        create_sources(spark, tmp_path / "first"), warehouse, EXTRACTED_ON, "first"
    )
    items_table = warehouse.table("fct_order_items")
    initial_rows = collect_sorted(items_table.read())
    # Reloading these rows would use an advanced high-water mark and keep only the later row.
    duplicate_key_orders = [order(2, date(2025, 3, 1)), order(2, date(2025, 4, 1))]
    updated_sources = create_sources(
        spark, tmp_path / "second", raw_orders=duplicate_key_orders
    )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        break_model(patch, "fct_order_items", failing)
        refresh_warehouse(updated_sources, warehouse, EXTRACTED_ON, "second")
    assert collect_sorted(items_table.read()) == initial_rows

    star = refresh_warehouse(updated_sources, warehouse, EXTRACTED_ON, "second")
    months = [date(2025, month, 1) for month in (1, 3, 4)]
    assert collect_sorted(star["fct_agg_monthly_gross_revenue"]) == [
        (month, 100) for month in months
    ]


def test_model_violating_contract_is_not_published(
    spark, tmp_path, warehouse, monkeypatch
):
    break_model(monkeypatch, "dim_suppliers", lambda df: df.drop("phone_number"))
    with pytest.raises(SchemaError, match="phone_number"):
        refresh_warehouse(create_sources(spark, tmp_path), warehouse, EXTRACTED_ON)
    missing_tables = {name for name in TABLES if not warehouse.table(name).exists()}
    assert missing_tables == {"dim_suppliers", "fct_agg_supplier_orders"}


def test_error_skips_downstream_and_retry_runs_only_incomplete_steps(
    spark, tmp_path, warehouse
):
    negative_balances = [{"s_suppkey": 1, "s_nationkey": 1, "s_acctbal": Decimal(-1)}]
    bad_sources = create_sources(
        spark,
        tmp_path / "bad",
        raw_orders=NEGATIVE_ORDERS,
        raw_supplier=negative_balances,
    )
    first_outcomes = CheckedBuild(bad_sources, warehouse, EXTRACTED_AT).attempt()

    status = {outcome.name: outcome.status for outcome in first_outcomes}
    assert len(status) == len(LINEAGE) + len(ALL_CHECKS)
    assert status["stg_orders_total_price_non_negative"] == "error"
    assert status["stg_suppliers_account_balance_non_negative"] == "warn"
    assert (
        status["fct_agg_supplier_orders"]
        == status["fct_orders_order_key_unique"]
        == "skipped"
    )
    assert status["dim_suppliers"] == status["orders_snapshot"] == "success"
    assert not warehouse.table("fct_orders").exists()

    retry_outcomes = CheckedBuild(
        create_sources(spark, tmp_path / "fixed"), warehouse, EXTRACTED_AT
    ).attempt()
    incomplete_steps = {
        outcome.step for outcome in first_outcomes if needs_retry([outcome])
    }
    assert {outcome.step for outcome in retry_outcomes} == incomplete_steps
    assert not needs_retry(retry_outcomes)
    assert warehouse.table("fct_orders").read().count() == 2
    assert warehouse.table("dim_suppliers").unused_folders() == []


def test_killed_checked_build_resumes_incomplete_steps(
    spark, tmp_path, warehouse, monkeypatch
):
    sources = create_sources(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        break_model(patch, "dim_suppliers", sys.exit)
        CheckedBuild(sources, warehouse, EXTRACTED_AT, checks=[]).attempt()
    resumed_outcomes = CheckedBuild(
        sources, warehouse, EXTRACTED_AT, checks=[]
    ).attempt()
    assert [(outcome.step, outcome.status) for outcome in resumed_outcomes] == [
        ("dim_suppliers", "success"),
        ("fct_agg_supplier_orders", "success"),
    ]


def test_missing_source_is_reported_and_retry_does_not_duplicate_failures(
    spark, tmp_path, warehouse
):
    checks = [
        NonNegative("raw_orders", "o_totalprice", store_failures=True),
        NotNull("raw_customer", "c_name", store_failures=True),
        NotNull("dim_parts", "name", store_failures=True, severity=WARN),
    ]
    complete_sources = create_sources(
        spark, tmp_path / "complete", raw_orders=NEGATIVE_ORDERS
    )
    complete_sources["raw_orders"].write.parquet(
        str(tmp_path / "partial" / "raw_orders")
    )

    def run_build(sources: Sources) -> dict:
        build = CheckedBuild(
            sources, warehouse, EXTRACTED_AT, checks, target_name="production"
        )
        return {outcome.name: outcome for outcome in build.attempt()}

    first_outcomes = run_build(Sources(spark, str(tmp_path / "partial")))
    assert first_outcomes["raw_part"].status == "error"
    assert "raw_part is missing" in first_outcomes["raw_part"].detail
    assert first_outcomes["dim_parts"].detail == "after stg_parts"

    run_build(complete_sources)
    for table in (CENTRAL_TABLE, HISTORY_TABLE):
        counts_df = warehouse.table(table).read().groupBy("test_name").count()
        assert dict(collect_sorted(counts_df)) == {check.name: 2 for check in checks}


@pytest.mark.parametrize(
    ("severity", "downstream"), [(WARN, "success"), (ERROR, "skipped")]
)
def test_skipped_check_blocks_downstream_only_at_error_severity(
    spark, tmp_path, warehouse, severity, downstream
):
    for table, rows in generate_clean_tables().items():
        if table != "raw_customer":
            write_source_file(tmp_path / f"{table}.parquet", table, rows)
    fk_check = Relationship(
        "raw_orders", "o_custkey", "raw_customer", "c_custkey", severity=severity
    )
    build = CheckedBuild(
        Sources(spark, str(tmp_path)), warehouse, EXTRACTED_AT, [fk_check]
    )
    status = {outcome.name: outcome.status for outcome in build.attempt()}
    assert status[fk_check.name] == status["dim_customers"] == "skipped"
    assert status["fct_order_items"] == status["orders_snapshot"] == downstream


def test_retry_with_tolerated_checks_builds_remaining_models(
    spark, sample_source, warehouse
):
    run_checked_build(spark, sample_source, warehouse.location)
    tolerated = [check.name for check in ALL_CHECKS if check not in AGGREGATE_CHECKS]
    outcomes_df = run_checked_build(
        spark, sample_source, warehouse.location, tolerated=tolerated
    )
    outcomes = outcomes_df.collect()
    assert sorted(row.step for row in outcomes if row.status == "success") == sorted(
        LINEAGE
    )
    assert {row.attempt for row in outcomes if row.status == "skipped"} == {1}
    failed_steps = {
        row.step for row in outcomes if row.status == "error" and row.attempt == 2
    }
    assert failed_steps and all(step.startswith("fct_agg_") for step in failed_steps)


def test_catalog_exposes_marts_to_sql_and_external_tools(spark, tmp_path, warehouse):
    publish_catalog(
        spark, write_sources(tmp_path / "empty"), warehouse.location, "shared"
    )
    assert spark.sql("SELECT count(order_key) FROM shared.fct_orders").first()[0] == 0

    source = write_sources(tmp_path / "dirty", **generate_dirty_tables(seed=2))
    data_dictionary_df = publish_catalog(spark, source, warehouse.location, "shared")
    expected = []
    for name in (*MARTS, "int_part_suppliers"):
        arrow_table = run_sql(
            source, load_specification(name if name in MARTS else f"{name}_v2")
        )
        deprecated_on = date(2026, 9, 30) if name.endswith("_v1") else None
        for field in from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True):
            counts = len(arrow_table), arrow_table[field.name].null_count
            data_type = field.dataType.simpleString()
            expected.append((name, field.name, data_type, *counts, deprecated_on))
    assert collect_sorted(data_dictionary_df) == sorted(expected)

    details = {
        row[0]: row[1]
        for row in spark.sql("DESCRIBE EXTENDED shared.fct_orders").collect()
    }
    parquet_glob = Path(details["Location"].removeprefix("file:"), "*", "*.parquet")
    assert (
        len(duckdb.read_parquet(str(parquet_glob)))
        == spark.table("shared.fct_orders").count()
        > 0
    )


def test_part_suppliers_v1_emits_deprecation_warning(spark, tmp_path):
    with pytest.warns(FutureWarning, match="2026-09-30"):
        int_part_suppliers_v1(spark, write_sources(tmp_path))
