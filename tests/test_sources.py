from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.schemas import SchemaError
from tallyhouse.sources.reader import MissingSourceError, Sources
from tallyhouse.sources.schemas import SCHEMAS
from tests.made_up import offer
from tests.support import collect_sorted, write_sources


@pytest.fixture
def offers(spark, tmp_path):
    source = write_sources(tmp_path / "declared", raw_partsupp=[offer(1, 2)])
    return Sources(spark, source)["raw_partsupp"]


@pytest.fixture(params=["folder", "catalog"])
def stored_as(spark, tmp_path, request):
    """Return a helper that writes ``raw_partsupp`` to a folder or catalog and returns Sources."""

    def write_offers(df) -> Sources:
        if request.param == "folder":
            df.write.parquet(str(tmp_path / "raw_partsupp"))
            return Sources(spark, str(tmp_path))
        spark.sql("CREATE SCHEMA IF NOT EXISTS landing")
        df.write.mode("overwrite").saveAsTable("landing.raw_partsupp")
        return Sources(spark, "catalog:landing")

    return write_offers


def test_narrower_types_are_widened_and_extra_columns_ignored(offers, stored_as):
    column_overrides = {
        "ps_partkey": col("ps_partkey").cast("int"),
        "ps_supplycost": col("ps_supplycost").cast("decimal(5,1)"),
        "extra": lit(1),
    }
    actual_df = stored_as(offers.withColumns(column_overrides))["raw_partsupp"]
    assert dict(actual_df.dtypes) == SCHEMAS["raw_partsupp"]
    assert collect_sorted(actual_df) == collect_sorted(offers)


def test_source_streams_from_folder_or_catalog(offers, stored_as):
    stream_df = stored_as(offers).stream("raw_partsupp", {})
    writer = (
        stream_df.writeStream.format("memory")
        .queryName("streamed")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    assert collect_sorted(offers.sparkSession.table("streamed")) == collect_sorted(
        offers
    )


def test_schema_error_lists_missing_and_incompatible_columns(offers, stored_as):
    higher_scale_cost = col("ps_supplycost").cast("decimal(12,3)")
    sources = stored_as(
        offers.drop("ps_comment").withColumn("ps_supplycost", higher_scale_cost)
    )
    with pytest.raises(
        SchemaError, match="raw_partsupp.*ps_supplycost.*ps_comment is missing"
    ):
        sources["raw_partsupp"]


def test_missing_source_error_includes_table_name(offers, stored_as):
    with pytest.raises(MissingSourceError, match="raw_orders"):
        stored_as(offers)["raw_orders"]


def test_utc_timestamps_preserve_wall_clock_time(spark, offers, tmp_path):
    utc_timestamp = expr("TIMESTAMP '2025-11-20 12:00:00Z'")
    offers.withColumn("loaded_at", utc_timestamp).write.parquet(
        str(tmp_path / "raw_partsupp")
    )
    assert collect_sorted(
        Sources(spark, str(tmp_path))["raw_partsupp"]
    ) == collect_sorted(offers)


def test_only_streaming_reads_accept_empty_folder(spark, tmp_path):
    (tmp_path / "raw_orders").mkdir()
    sources = Sources(spark, str(tmp_path))
    assert dict(sources.stream("raw_orders", {}).dtypes) == SCHEMAS["raw_orders"]
    with pytest.raises(MissingSourceError, match="raw_orders"):
        sources["raw_orders"]


def test_applies_latest_change_by_load_no_then_change_id(spark, tmp_path):
    def build_change(load_no, change_id, op, row):
        return {"load_no": load_no, "change_id": change_id, "op": op} | row

    source = write_sources(
        tmp_path,
        raw_partsupp=[offer(1, 1), offer(1, 1), offer(2, 1), offer(None, 1)],
        partsupp_changes=[
            build_change(2, 1, "U", offer(1, 1, cost=8)),
            build_change(1, 9, "U", offer(1, 1, cost=7)),
            build_change(1, 2, "D", offer(2, 1)),
            build_change(2, 3, "d", offer(2, 1, cost=6)),
        ],
    )
    costs = [
        collect_sorted(sources["raw_partsupp"].select("ps_partkey", "ps_supplycost"))
        for sources in Sources(spark, source).states(2)
    ]
    default_cost = Decimal(5)
    assert costs == [
        [(1, default_cost), (1, default_cost), (2, default_cost), (None, default_cost)],
        [(1, Decimal(7)), (None, default_cost)],
        [(1, Decimal(8)), (2, Decimal(6)), (None, default_cost)],
    ]
