import shlex
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cli.main import main
from tests.made_up import generate_clean_tables, line, order
from tests.support import collect_sorted, write_sources


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner for sources whose first CDC load adds an order with a negative total."""
    cdc_fields = {"change_id": 1, "load_no": 1, "op": "I"}
    tables = generate_clean_tables(
        orders_changes=[
            cdc_fields | order(3, date(2025, 3, 1), o_totalprice=Decimal(-1))
        ],
        lineitem_changes=[cdc_fields | line(3)],
    )
    path_args = [
        "--source",
        write_sources(tmp_path, **tables),
        "--target",
        warehouse.location,
    ]
    return lambda command: main([*shlex.split(command), *path_args])


def test_build_refresh_and_query(run, warehouse, capsys):
    assert run("build --as-of 2025-11-20") == 0
    assert run("refresh --load 1 --as-of 2025-11-27") == 0

    metric_query = (
        "total_revenue --group-by metric_time --grain year --where region EUROPE ASIA"
    )
    assert run(f"metrics {metric_query} --since 2025-02-01 --into answer") == 0
    assert collect_sorted(warehouse.table("answer").read()) == [(date(2025, 1, 1), 200)]

    assert run("export --only monthly_revenue_summary") == 0
    assert warehouse.table("semantic_layer.monthly_revenue_summary").read().count() == 3

    assert run("export --only cumulative_revenue") == 0
    exported_days = (
        warehouse.table("semantic_layer.cumulative_revenue").read().select("date_day")
    )
    assert collect_sorted(exported_days)[-1] == (date(2025, 12, 26),)

    assert run("sql 'SELECT max(order_key) AS n FROM fct_orders' --into n") == 0
    assert collect_sorted(warehouse.table("n").read()) == [(3,)]

    capsys.readouterr()
    assert run("page fct_orders --size 1 --offset 2") == 0
    assert "2025-03-01" in capsys.readouterr().out


def test_individual_load_commands(run, warehouse):
    assert run("load-order-items") == 0
    audit_command = (
        f"run loads.order_items.audit_incremental_drift --built {warehouse.location}"
    )
    assert run(f"{audit_command} --into drift") == 0
    assert collect_sorted(
        warehouse.table("drift").read().select("order_key", "drift")
    ) == [(3, "missing")]

    assert run("backfill 2025-03-01 2025-03-31 --load 1") == 0
    assert run("compact int_order_items") == 0
    with pytest.warns(FutureWarning, match="deprecated"):
        assert run("load-offers --version 1") == 0
    assert run("snapshot --of raw_partsupp --updated-at 'date(loaded_at)'") == 0
    assert run("snapshot --load 1") == 0
    expected_counts = {
        "int_order_items": 3,
        "int_part_suppliers_v1": 1,
        "orders_snapshot": 3,
    }
    assert {
        name: warehouse.table(name).read().count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("check source staging", None),
        ("check staging --load 1", "total_price"),
        ("check staging --load 1 --warn stg_orders_total_price_non_negative", None),
        ("checked-build --load 1 --as-of 2025-11-27", "retry with --as-of 2025-11-27"),
        ("check shipping reconciliation", None),
        ("catalog --schema from_the_command_line", None),
        ("compact nothing", "there is no table"),
        ("contracts", None),
        ("freshness --as-of 2025-12-01", None),
        ("freshness --as-of 2026-02-01", "raw_orders"),
        ("gate orders --as-of 2025-12-01", None),
        ("gate orders --as-of 2025-01-15", "check 1"),
        (
            "metrics total_revenue --where is_high_priority true --where customer 1",
            None,
        ),
        ("metrics happiness", "unknown metric happiness"),
    ],
)
def test_exit_code_and_stderr_report_errors(run, capsys, command, complaint):
    assert run(command) == (1 if complaint else 0)
    assert (complaint or "") in capsys.readouterr().err


def test_runs_jobs_by_dotted_path(run, warehouse):
    assert run("run analytics.dashboards.active_orders_trend --into trend") == 0
    assert run("run streaming.changes.stream_orders_upsert --max-files 1") == 0
    assert warehouse.table("trend").read().count() == 2
    assert warehouse.table("current_orders").read().count() == 3
