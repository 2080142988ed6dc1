import json
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.quality import failures
from tallyhouse.quality.checks import (
    WARN,
    AcceptedValues,
    AggregatesEqual,
    Between,
    LatestPeriod,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
)
from tallyhouse.quality.custom import Condition, CountQuery, FailingRowsQuery
from tallyhouse.quality.dropped_lines import QUARANTINE_TABLE, audit_dropped_lines
from tallyhouse.quality.freshness import check_source_freshness
from tallyhouse.quality.gate import GateError, publish_if_passing
from tallyhouse.quality.report import (
    QualityError,
    run_checks,
    build_quality_report,
    raise_on_errors,
)
from tallyhouse.quality.suites import ALL_CHECKS
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.timeline import EXTRACTED_AT
from tests.made_up import generate_clean_tables, line
from tests.support import failing, create_df, collect_sorted, write_sources

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)

# Expected failure count for each check when run against the `tables` fixture.
EXPECTED_FAILURES = {
    Unique("child", "id"): 0,
    Unique("child", "n"): 1,
    NotNull("child", "id"): 0,
    NotNull("child", "n"): 2,
    NonNegative("child", "id"): 0,
    NonNegative("child", "n"): 2,
    Between("child", "n", -1, 5): 0,
    Between("child", "n"): 0,
    Between("child", "n", min_value=0): 2,
    Between("child", "n", max_value=4): 1,
    AcceptedValues("child", "n", (-1, 5)): 0,
    AcceptedValues("child", "n", (5,)): 1,
    Relationship("parent", "n", "child", "n"): 0,
    Relationship("child", "n", "parent", "n"): 2,
    AggregatesEqual("child", "n", "child", ("id",)): 0,
    AggregatesEqual("child", "n", "parent", ("id",)): 4,
    AggregatesEqual("child", "n", "parent", (), "max(n)"): 0,
    AggregatesEqual("child", "n", "parent", (), "count(n)", "count(*)"): 0,
    AggregatesEqual("child", "n", "parent", (), "count(n)", "count(n)"): 1,
    AggregatesEqual(
        "child", "n", "child", ("id",), "count(*)", other_group_by=("6 - id",)
    ): 0,
    AggregatesEqual(
        "child", "n", "child", ("id",), "count(*)", other_group_by=("id + 1",)
    ): 2,
    Relationship("parent", "n", "priced", "n"): 0,
    Relationship("priced", "n", "parent", "n"): 1,
    Condition("child", "small", "n < 9"): 0,
    Condition("child", "above_id", "n > id"): 2,
    FailingRowsQuery(
        "parent", "orphans", "FROM {parent} ANTI JOIN {child} USING (id)"
    ): 0,
    FailingRowsQuery(
        "child", "orphans", "FROM {child} ANTI JOIN {parent} USING (id)"
    ): 3,
    CountQuery("child", "large", "SELECT count_if(n > 9), 'ignored' FROM {child}"): 0,
    CountQuery("child", "negative", "SELECT count_if(n < 0) FROM {child}"): 2,
    CountQuery("child", "no_row", "SELECT 0 FROM {child} WHERE n > 9"): 1,
    LatestPeriod("child", "n", "id", 0): 0,
    LatestPeriod("child", "id", "n", 3): 0,
    LatestPeriod("child", "id", "n", 2): 1,
}


@pytest.fixture
def tables(spark):
    schema = "id int, n int"
    return {
        "child": create_df(
            spark, schema, (1, -1), (2, -1), (3, 5), (4, None), (5, None)
        ),
        "parent": create_df(spark, schema, (3, 5), (3, 5), (4, None)),
        "priced": create_df(
            spark, "n decimal(12,2)", (Decimal(5),), (Decimal("5.25"),)
        ),
    }


def test_batched_and_individual_checks_return_same_failure_counts(tables):
    individual_counts = {check: check.failures(tables) for check in EXPECTED_FAILURES}
    batch_results = run_checks(tables, list(EXPECTED_FAILURES))
    assert (
        individual_counts
        == {check: count for check, (count, _) in batch_results.items()}
        == EXPECTED_FAILURES
    )


@pytest.mark.parametrize(
    "check",
    [
        c
        for c in EXPECTED_FAILURES
        if hasattr(c, "sql") or getattr(c, "aggregate", None)
    ],
)
def test_custom_checks_gate_writes_and_store_failing_rows(tables, warehouse, check):
    should_pass = EXPECTED_FAILURES[check] == 0
    failures.store_failures(tables, [replace(check, store_failures=True)], warehouse)
    assert failures.get_failure_table(warehouse, check).read().isEmpty() == should_pass
    try:
        publish_if_passing(tables, [check], "child", warehouse)
    except GateError as error:
        assert error.failures == EXPECTED_FAILURES[check]
    assert warehouse.table("child").exists() == should_pass


def test_declared_checks_have_unique_names():
    assert len({check.name for check in ALL_CHECKS}) == len(ALL_CHECKS) == 79


def test_report_raises_on_errors_but_not_warnings(tables):
    warn_check = NotNull("child", "n", severity=WARN)
    raise_on_errors(build_quality_report(tables, [warn_check, Unique("child", "id")]))
    with pytest.raises(QualityError, match="check_type=unique") as exc_info:
        raise_on_errors(
            build_quality_report(tables, [warn_check, Unique("child", "n")])
        )
    assert "not_null" not in str(exc_info.value)


def test_quality_gate_fails_fast_and_preserves_existing_table(tables, warehouse):
    publish_if_passing(tables, [Unique("child", "id")], "child", warehouse)
    tables |= {
        "child": tables["child"].where("id < 3"),
        "parent": failing(tables["parent"]),
    }
    checks = [Unique("child", "id"), Unique("child", "n"), Unique("parent", "n")]
    with pytest.raises(GateError, match="check 2"):
        publish_if_passing(tables, checks, "child", warehouse)
    assert warehouse.table("child").read().count() == 5


def test_stored_failures_are_cleared_when_check_passes(tables, warehouse):
    check = NonNegative("child", "n", store_failures=True)
    first_run_df = failures.record_failures(tables, [check], warehouse, MONDAY)
    second_run_df = failures.record_failures(
        {"child": tables["parent"]}, [check], warehouse, TUESDAY
    )
    assert (first_run_df.count(), second_run_df.count()) == (2, 0)
    assert failures.get_failure_table(warehouse, check).read().count() == 0


def test_central_table_includes_only_executed_checks_with_store_failures(
    tables, warehouse
):
    stored_check = NonNegative("child", "n", store_failures=True)
    unstored_check = NotNull("child", "n")
    first_run_df = failures.record_failures(
        tables, [stored_check, unstored_check], warehouse, MONDAY
    )
    second_run_df = failures.record_failures(
        tables, [unstored_check], warehouse, TUESDAY
    )
    assert {row.test_name for row in first_run_df.collect()} == {stored_check.name}
    assert (second_run_df.count(), second_run_df.dtypes) == (0, first_run_df.dtypes)


def test_failure_json_preserves_nulls_decimals_and_special_characters(spark, warehouse):
    text = 'a "quoted"\nline \N{SNOWMAN}'
    df = create_df(
        spark, "id int, price decimal(12,2), note string", (None, Decimal("1.50"), text)
    )
    check = NotNull("rows", "id", store_failures=True)
    failures_df = failures.record_failures({"rows": df}, [check], warehouse, MONDAY)
    assert json.loads(failures_df.first()[2]) == {
        "id": None,
        "price": "1.50",
        "note": text,
    }


def test_failure_history_is_idempotent_and_excludes_development_runs(tables, warehouse):
    checks = [NotNull("child", "n", store_failures=True)]
    history_table = warehouse.table(failures.HISTORY_TABLE)
    failures.record_failures(tables, checks, warehouse, MONDAY, "default")
    assert not history_table.exists()
    for run_at in (MONDAY, TUESDAY, MONDAY):
        failures.record_failures(tables, checks, warehouse, run_at, "production")
    assert collect_sorted(history_table.read().groupBy("_timestamp").count()) == [
        (MONDAY, 2),
        (TUESDAY, 2),
    ]


def test_failure_history_records_different_checks_with_same_timestamp(
    tables, warehouse
):
    for check_cls in (NotNull, NonNegative):
        checks = [check_cls("child", "n", store_failures=True)]
        failures.record_failures(tables, checks, warehouse, MONDAY, "production")
    assert warehouse.table(failures.HISTORY_TABLE).read().count() == 4


def test_source_is_stale_one_second_after_freshness_threshold(spark, tmp_path):
    ages = [timedelta(days, seconds) for days in (60, 180, 360) for seconds in (0, 1)]
    source = write_sources(tmp_path, **generate_clean_tables(raw_region=[]))
    report = collect_sorted(
        check_source_freshness(spark, source, [EXTRACTED_AT + age for age in ages])
    )

    def get_statuses(table: str) -> list[str]:
        return [row[-1] for row in report if row[1] == table]

    assert get_statuses("raw_orders") == ["pass"] + ["error"] * 5
    assert get_statuses("raw_part") == ["pass"] * 3 + ["warn"] * 2 + ["error"]
    assert get_statuses("raw_customer") == ["pass"] * 6
    assert get_statuses("raw_region") == ["error"] * 6


def test_dropped_lines_are_quarantined_with_all_columns(spark, tmp_path, warehouse):
    line_items = [line(1), line(1, 2, l_partkey=2, l_comment="no offer")]
    source = write_sources(tmp_path, **generate_clean_tables(raw_lineitem=line_items))
    audit_dropped_lines(spark, source, warehouse.location)
    quarantine_df = warehouse.table(QUARANTINE_TABLE).read()
    assert quarantine_df.columns == [*RAW_SCHEMAS["raw_lineitem"], "reason"]
    assert collect_sorted(quarantine_df.select("l_comment", "reason")) == [
        ("no offer", "no_offer")
    ]
