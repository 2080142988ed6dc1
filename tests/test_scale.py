"""Tests for the query plan properties that let jobs scale to large datasets."""

import re
from datetime import date

import pytest

from tallyhouse.analytics import dashboards, estimates, supply
from tallyhouse.metrics import reports
from tallyhouse.metrics.query import query_metrics
from tallyhouse.metrics.slicing import since, until
from tallyhouse.models import jobs
from tallyhouse.models.star import MODELS, Star
from tallyhouse.quality import findings, report
from tallyhouse.quality.checks import LatestPeriod
from tallyhouse.quality.dropped_lines import dropped_lines
from tallyhouse.sources.schemas import SCHEMAS
from tests.made_up import generate_clean_tables, line, offer, order
from tests.support import final_plan, settings, write_source_file, write_sources

# Simulate large inputs: disable auto-broadcast and lower the skew threshold to a kilobyte.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.files.minPartitionNum": "4",
}


def find_scans(plan: str, prefix: str) -> list[str]:
    """Return the plan's Parquet scans of the table whose columns start with ``prefix``."""
    return re.findall(rf"FileScan parquet \[{prefix}_.*", plan)


@pytest.fixture(scope="module")
def hot_source(tmp_path_factory) -> str:
    """Write skewed sources: 1/3 of line items have order 0 and part 0; 1/3 of orders have key 1."""

    def skew_key(key: int, hot_key: int) -> int:
        return key if key % 3 else hot_key

    keys = range(2, 12_000)
    source_dir = tmp_path_factory.mktemp("hot")
    tables = generate_clean_tables(
        raw_orders=[
            order(0, None),
            *(order(skew_key(n, 1), None, o_clerk=str(n**9)) for n in keys),
        ],
        raw_lineitem=[
            line(-1),
            *(
                line(
                    skew_key(n, 0), n, n, l_partkey=skew_key(n, 0), l_shipmode=str(n**9)
                )
                for n in keys
            ),
        ],
        raw_part=[{"p_partkey": n} for n in (0, *keys)],
        raw_partsupp=[offer(n, 1) for n in (0, *keys)],
    )
    for table in SCHEMAS:
        for file_index in range(4):
            rows = tables.get(table, [])[file_index::4]
            write_source_file(source_dir / table / f"{file_index}.parquet", table, rows)
    return str(source_dir)


@pytest.mark.parametrize(
    ("derive", "hot_joins"),
    [
        pytest.param(lambda star: star["int_order_items"], 1, id="int_order_items"),
        pytest.param(lambda star: star["fct_order_items"], 2, id="fct_order_items"),
        pytest.param(lambda star: star["fct_orders"], 1, id="fct_orders"),
        pytest.param(dropped_lines, 2, id="dropped_lines"),
    ],
)
def test_joins_split_skewed_partitions(spark, hot_source, derive, hot_joins):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = final_plan(derive(Star.open(spark, hot_source)))
    assert plan.count("skew=true") >= hot_joins


def test_skewed_customer_key_uses_preaggregation_or_skew_join(spark, tmp_path):
    keys = range(12_000)
    tables = generate_clean_tables(
        raw_customer=[{"c_custkey": n, "c_nationkey": 1} for n in keys]
    )
    star = Star.open(spark, write_sources(tmp_path, **tables))
    items_df = spark.range(len(keys), numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS customer_key",
        "xxhash64(id) AS supplier_key",
        "id AS quantity",
    )
    star.pin("fct_order_items", items_df)
    with settings(spark, LARGE_SCALE_SETTINGS):
        preagg_plan = final_plan(query_metrics(star, ["total_items_sold"], ["region"]))
        skew_plan = final_plan(
            query_metrics(star, ["total_items_sold"], ["region", "supplier_region"])
        )
    assert re.search(
        r"keys=\[customer_key#\d+L\], functions=\[partial_sum", preagg_plan
    )
    assert re.search(r"skew=true\) \[customer_key", skew_plan)


def test_models_avoid_broadcasts_cross_joins_python_udfs_and_single_partitions(
    spark, hot_source
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        star = Star.open(spark, hot_source)
        for name in MODELS:
            plan = star[name]._jdf.queryExecution().executedPlan().toString()
            assert not re.search(
                "Broadcast|Cartesian|Python|SinglePartition", plan
            ), name


def test_sources_bucketed_by_order_key_join_without_shuffle(spark, hot_source):
    spark.sql("CREATE SCHEMA bucketed")
    for table, key in (("raw_orders", "o_orderkey"), ("raw_lineitem", "l_orderkey")):
        Star.open(spark, hot_source)[table].write.bucketBy(4, key).saveAsTable(
            f"bucketed.{table}"
        )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "Exchange" not in final_plan(
            Star.open(spark, "catalog:bucketed")["int_order_items"]
        )


def test_lookup_pushes_key_range_down_to_every_scan(spark, warehouse):
    table = warehouse.table("numbers")
    for start in (0, 50, 70):
        table.upsert(spark.range(start, 100).toDF("n_key"), ["n_key"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(table.lookup(spark.range(45, 75).toDF("n_key")))
    assert all("GreaterThanOrEqual(n_key,45)" in scan for scan in find_scans(plan, "n"))


def count_partitions_read(df) -> int:
    """Run a single-table query and count the partitions scanned. It must be planned without AQE."""
    final_plan(df)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_order_metrics_scan_two_line_item_columns_once(spark, sample_source):
    (scan,) = find_scans(
        final_plan(reports.orders_by_time_grain(spark, sample_source)), "l"
    )
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:decimal(12,2)>" in scan


def test_customer_geography_does_not_scan_orders(spark, sample_source):
    regions_df = Star.open(spark, sample_source)["dim_customers"].select(
        "customer_key", "region"
    )
    assert find_scans(final_plan(regions_df), "o") == []


def test_dim_customers_scans_orders_once(spark, sample_source):
    assert (
        len(
            find_scans(
                final_plan(Star.open(spark, sample_source)["dim_customers"]), "o"
            )
        )
        == 1
    )


def test_metric_filters_are_pushed_down(spark, sample_source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(reports.urgent_orders_by_week(spark, sample_source))
    assert "GreaterThanOrEqual(o_orderdate,2024-01-01)" in plan
    assert "In(o_orderpriority" in plan
    assert "In(r_name" in plan


def test_source_checks_scan_each_table_once(spark, sample_source):
    assert (
        final_plan(report.run_source_checks(spark, sample_source)).count("FileScan")
        == 8
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.fct_agg_supplier_orders,
        reports.items_by_fulfilment_month,
        reports.monthly_customers,
        jobs.fct_agg_returned_orders_by_month,
        dashboards.business_pulse,
        estimates.approx_active_customers,
        supply.delivery_timeliness,
    ],
)
def test_reports_scan_line_items_once_without_cross_joins(spark, sample_source, job):
    plan = final_plan(job(spark, sample_source))
    (scan,) = find_scans(plan, "l")
    assert "l_comment" not in scan
    assert not re.search("Cartesian|NestedLoop|Python|md5", plan)


def test_latest_period_check_avoids_global_window_and_recomputation(
    spark, sample_source
):
    large_table_check = LatestPeriod("stg_line_items", "quantity", "ship_date", 0)
    assert "Window" not in final_plan(
        large_table_check.violations(Star.open(spark, sample_source))
    )
    assert (
        find_scans(
            final_plan(findings.check_latest_return_rate(spark, sample_source)), "l"
        )
        == []
    )


def test_order_attributes_do_not_rescan_line_items(spark, sample_source):
    assert (
        len(
            find_scans(
                final_plan(reports.trade_between_regions(spark, sample_source)), "l"
            )
        )
        == 1
    )


@pytest.mark.parametrize("model", ["fct_order_items", "dim_parts"])
def test_pagination_avoids_global_sort(spark, sample_source, model):
    pages_df = dashboards.browse_pages(
        spark, sample_source, model=model, offsets=[0, 50_000]
    )
    assert "rangepartitioning" not in final_plan(pages_df)
    assert pages_df.count() == 10
