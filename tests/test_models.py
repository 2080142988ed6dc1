from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.models import dimensions, intermediate, jobs
from tallyhouse.models.contracts import validate_contract
from tallyhouse.models.star import MODELS, Star
from tallyhouse.operators.schemas import SchemaError
from tallyhouse.timeline import Calendar
from tests.made_up import generate_clean_tables
from tests.support import amount, create_df, collect_sorted, write_sources

# Each case is (customer lifetime value, expected tier, expected high/mid/low flags).
LIFETIME_VALUE_BOUNDARY_CASES = [
    ("-1", "tier1", "NNN"),
    ("200000", "tier1", "NNY"),
    ("200000.01", "tier4", "NNY"),
    ("999999.50", None, "NNN"),
    ("1000000", "tier3", "NYN"),
    ("2000000", None, "NYN"),
    ("3000000", "tier2", "NNN"),
    ("3000000.01", "tier2", "YNN"),
    (None, None, "NNY"),
]


def test_tiers_and_flags_preserve_gaps_between_thresholds(spark):
    totals = [
        (key, amount(total))
        for key, (total, _, _) in enumerate(LIFETIME_VALUE_BOUNDARY_CASES)
    ]
    orders_df = create_df(
        spark, "customer_key bigint, total_price decimal(12,2)", *totals
    )
    customers_df = spark.range(len(totals) + 1).toDF("customer_key")

    tiers = [
        row[2]
        for row in collect_sorted(intermediate.customer_tiers(customers_df, orders_df))
    ]
    flags = [
        "".join(row[2:])
        for row in collect_sorted(intermediate.customer_flags(customers_df, orders_df))
    ]
    assert list(zip(tiers, flags, strict=True)) == [
        case[1:] for case in LIFETIME_VALUE_BOUNDARY_CASES
    ]


def test_typical_lifetime_values_map_to_expected_tiers(spark):
    # One mid-range lifetime value per tier, ordered from tier1 to tier4.
    totals = enumerate(map(amount, ("163443", "4134568", "1428872", "418512")))
    orders_df = create_df(
        spark, "customer_key bigint, total_price decimal(12,2)", *totals
    )
    tiers = collect_sorted(intermediate.customer_tiers(orders_df, orders_df))
    assert [row[2] for row in tiers] == ["tier1", "tier2", "tier3", "tier4"]


def test_sample_line_item_pricing_matches_known_totals(spark, sample_source):
    line_items_df = spark.read.parquet(f"{sample_source}/lineitem.parquet").selectExpr(
        "CAST(l_extendedprice AS decimal(12,2)) AS extended_price",
        "CAST(l_quantity AS bigint) AS quantity",
        "CAST(l_discount AS decimal(12,2)) AS discount_percentage",
        "CAST(l_tax AS decimal(12,2)) AS tax_rate",
    )
    totals_df = intermediate.priced(line_items_df).agg(
        F.sum("base_price"), F.sum("item_discount_amount")
    )
    assert collect_sorted(totals_df) == [
        (amount("285917445.822"), amount("-159247546.531"))
    ]


def test_calendar_includes_every_hour_across_dst_transition(spark):
    hours_df = dimensions.hours(spark, Calendar(date(2024, 3, 10), date(2024, 3, 12)))
    assert collect_sorted(hours_df) == [
        (datetime(2024, 3, d, h),) for d in (10, 11) for h in range(24)
    ]
    assert collect_sorted(dimensions.days(hours_df)) == [
        (date(2024, 3, 10),),
        (date(2024, 3, 11),),
    ]


def test_part_suppliers_model_defaults_to_latest_version(spark, sample_source):
    star = Star.open(spark, sample_source)
    inputs = [star[name] for name in MODELS["int_part_suppliers_v2"].inputs]
    assert intermediate.offers(*inputs).columns == star["int_part_suppliers_v2"].columns
    assert "container" in intermediate.offers(*inputs, version=1).columns
    with pytest.raises(ValueError, match="no version 3"):
        intermediate.offers(*inputs, version=3)


def test_contract_violation_reports_all_mismatched_columns(spark, sample_source):
    suppliers_df = Star.open(spark, sample_source)["dim_suppliers"]
    invalid_df = suppliers_df.drop("region").withColumns(
        {"fax": lit(1), "nation": lit(1)}
    )
    with pytest.raises(SchemaError, match="dim_suppliers") as exc_info:
        validate_contract("dim_suppliers", invalid_df)
    assert exc_info.value.problems == {
        "fax": "is not expected",
        "nation": "is int instead of string",
        "region": "is missing",
    }


def test_republishing_replaces_view_without_materializing(
    spark, sample_source, tmp_path
):
    jobs.publish_master_data_views(spark, sample_source)
    jobs.publish_master_data_views(
        spark, write_sources(tmp_path, **generate_clean_tables())
    )
    view_df = spark.sql("SELECT name FROM stg_nations")
    assert collect_sorted(view_df) == [("NORWAY",)]
    assert [Path(file).name for file in view_df.inputFiles()] == ["raw_nation.parquet"]


def test_rebuild_overwrites_stored_table(spark, sample_source, tmp_path, warehouse):
    jobs.dim_parts(spark, sample_source, warehouse.location)
    jobs.dim_parts(
        spark, write_sources(tmp_path, **generate_clean_tables()), warehouse.location
    )
    stored_df = Star.open(spark, sample_source, built=warehouse.location)["dim_parts"]
    assert collect_sorted(stored_df.select("part_key")) == [(1,), (2,)]


def test_calendar_is_loaded_from_built_warehouse(spark, sample_source, warehouse):
    with pytest.raises(FileNotFoundError, match="no model has been built"):
        Star.open(spark, sample_source, built=warehouse.location)
    future_star = Star.open(spark, sample_source, as_of=date(2030, 1, 1))
    warehouse.replace("time_spine_daily", future_star["time_spine_daily"])
    assert (
        Star.open(spark, sample_source, built=warehouse.location).calendar
        == future_star.calendar
    )


def test_returned_orders_are_sorted_by_month_descending(spark, sample_source):
    report = jobs.fct_agg_returned_orders_by_month(spark, sample_source).collect()
    months = [row.order_month or date.min for row in report]
    assert months == sorted(months, reverse=True)
