import os
import re
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from tallyhouse.operators.schemas import SchemaError
from tallyhouse.storage.catalog import register_partitions, register_table
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import Scratch, get_checkpoint_dir
from tallyhouse.storage.table import BROADCAST_BYTES, Batch, Partitioning, State, Table
from tallyhouse.storage.warehouse import Warehouse
from tests.support import (
    failing,
    final_plan,
    create_df,
    sort_rows,
    collect_sorted,
    settings,
)

ROW_SCHEMA = "key bigint, value bigint"
BY_TENS = Partitioning("tens", "bigint", "nullif(value div 10, 0)", "key")


@pytest.fixture(params=[None, BY_TENS], ids=["whole", "partitioned"])
def table(spark, tmp_path, request):
    table = Table(spark, str(tmp_path / "things"), request.param)
    table.replace(create_df(spark, ROW_SCHEMA, (1, 10), (1, 11), (2, 20), (None, 0)))
    return table


def test_upsert_replaces_all_matching_rows_and_applies_deletes(spark, table):
    table.upsert(
        create_df(spark, ROW_SCHEMA, (1, 12), (None, 1), (3, 30), (3, 31)), ["key"]
    )
    table.upsert(
        create_df(spark, ROW_SCHEMA, (3, 32)),
        ["key"],
        delete=create_df(spark, "key bigint", (2,), (3,)),
    )
    assert collect_sorted(table.read()) == [(1, 12), (3, 32), (None, 1)]
    assert collect_sorted(
        table.lookup(create_df(spark, "key bigint", (2,), (None,)))
    ) == [(None, 1)]
    assert not re.search("Join|Exchange|Union", final_plan(table.read()))


@pytest.mark.parametrize("table", [BY_TENS], indirect=True)
def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = set(table.read().inputFiles())
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 35)), ["key"])
    after = set(table.read().inputFiles())
    assert {Path(file).parent.name for file in before ^ after} == {"tens=1", "tens=3"}
    assert [Path(folder).name for folder in table.unused_folders()] == ["tens=1"]


@pytest.mark.parametrize("table", [BY_TENS], indirect=True)
@pytest.mark.parametrize(
    ("room", "shuffled"), [(BROADCAST_BYTES, [20, 25]), (0, [12, 20, 25, 31])]
)
def test_delete_only_partitions_skip_shuffle_unless_keys_exceed_broadcast_limit(
    spark, table, monkeypatch, room, shuffled
):
    table.replace(
        create_df(
            spark, ROW_SCHEMA, (1, 10), (4, 12), (2, 20), (None, 30), (5, 31), (None, 0)
        )
    )
    original, shuffled_dfs = table._gathered, []
    monkeypatch.setattr(
        table, "_gathered", lambda df: shuffled_dfs.append(df) or original(df)
    )
    monkeypatch.setattr("tallyhouse.storage.table.BROADCAST_BYTES", room)
    table.upsert(
        create_df(spark, ROW_SCHEMA, (1, 25)),
        ["key"],
        delete=create_df(spark, ROW_SCHEMA, (None, None)),
    )
    assert sorted(row.value for df in shuffled_dfs for row in df.collect()) == shuffled
    assert collect_sorted(table.read()) == [(1, 25), (2, 20), (4, 12), (5, 31)]
    assert table.state().partitions.keys() == {"1", "2", "3"}


def test_random_upserts_match_in_memory_reference(spark, table):
    rng, keys, expected = (
        Random(1),
        [None, 1, 2, 3, 4, 5, 6],
        collect_sorted(table.read()),
    )
    for _ in range(7):
        updates = [(key, rng.randrange(40)) for key in rng.choices(keys, k=2)]
        deleted_key = rng.choice(keys)
        table.upsert(
            create_df(spark, ROW_SCHEMA, *updates),
            ["key"],
            delete=create_df(spark, ROW_SCHEMA, (deleted_key, None)),
        )
        affected_keys = {deleted_key, *(key for key, _ in updates)}
        expected = [row for row in expected if row[0] not in affected_keys] + updates
        assert collect_sorted(table.read()) == sort_rows(expected)


def test_deleting_all_rows_preserves_schema(spark, table):
    table.upsert(create_df(spark, ROW_SCHEMA), ["key"], delete=table.read())
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)
    assert spark.read.parquet(table.location()).columns[:2] == ["key", "value"]


def test_compaction_preserves_rows_and_run_ids_and_releases_old_folders(spark, table):
    table.append(create_df(spark, ROW_SCHEMA, (1, 12)), run="first")
    before = collect_sorted(table.read())
    table.compact()
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 13)), ["key"], run="first")
    assert collect_sorted(table.read()) == before
    assert len(table.unused_folders()) == 2


def test_append_is_idempotent_per_run(spark, table):
    for run in (
        "monday",
        "tuesday",
        "monday",
        Batch("a", 4),
        Batch("a", 3),
        Batch("b", 0),
    ):
        table.append(create_df(spark, ROW_SCHEMA, (9, 90)), run)
    assert table.read().where("key = 9").count() == 4


def test_state_never_evicts_named_runs():
    state = State()
    for run_number in range(2000):
        state = state.after(f"run-{run_number}")
    assert state.has("run-0") and not state.has("run-2000")


def test_pointer_file_does_not_grow_with_micro_batches(spark, table, tmp_path):
    sizes = set()
    for batch_id in range(4):
        table.append(create_df(spark, ROW_SCHEMA, (9, 90)), Batch("stream", batch_id))
        sizes.add((tmp_path / "things" / "current.json").stat().st_size)
    assert len(sizes) == 1
    assert {path.name for path in (tmp_path / "things").iterdir()} == {
        "current.json",
        "data",
    }


def test_appends_and_upserts_can_be_interleaved(spark, table):
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 12)), ["key"])
    table.append(create_df(spark, ROW_SCHEMA, (1, 13), (4, 40)))
    assert collect_sorted(table.read().where("key = 1")) == [(1, 12), (1, 13)]
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 14)), ["key"])
    assert collect_sorted(table.read()) == [(1, 14), (2, 20), (4, 40), (None, 0)]


def test_upserts_can_use_different_key_columns(spark, table):
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 20)), ["key"])
    table.upsert(create_df(spark, ROW_SCHEMA, (7, 20)), ["value"])
    assert collect_sorted(table.read()) == [(7, 20), (None, 0)]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    before = collect_sorted(table.read())
    df = create_df(spark, ROW_SCHEMA, (5, 50))
    key_args = [["key"]] if write == "upsert" else []
    with pytest.raises(Exception, match="stopped"):
        getattr(table, write)(failing(df), *key_args, run="run")
    assert collect_sorted(table.read()) == before
    getattr(table, write)(df, *key_args, run="run")
    assert (5, 50) in collect_sorted(table.read())


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("key = 2"))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_schema_mismatch_is_rejected_before_writing(spark, table):
    with pytest.raises(SchemaError, match="value is string instead of bigint"):
        table.upsert(create_df(spark, "key bigint, value string", (1, "x")), ["key"])
    assert table.unused_folders() == []


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="nothing"):
        warehouse.table("nothing").read()


def test_table_supports_file_system_without_overwrite_on_rename(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.tables.link./mounted"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    table = Table(spark, "viewfs://tables/mounted/things", BY_TENS)
    for value in (10, 20):
        table.upsert(create_df(spark, ROW_SCHEMA, (1, value)), ["key"])
    assert collect_sorted(table.read()) == [(1, 20)]


def test_register_table_refreshes_data_but_rejects_schema_changes(
    spark, table, tmp_path
):
    name = f"default.{tmp_path.name}"
    for rows in ([(1, 10)], [], [(2, 20), (3, 0)]):
        table.replace(create_df(spark, ROW_SCHEMA, *rows))
        register_table(table, name)
        assert collect_sorted(spark.sql(f"SELECT key, value FROM {name}")) == rows
    table.replace(create_df(spark, "key string, value bigint", ("x", 1)))
    with pytest.raises(SchemaError, match="key is string"):
        register_table(table, name)
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("table", [BY_TENS], indirect=True)
def test_register_partitions_reflects_upserts_without_copying_data(
    spark, table, tmp_path
):
    name = f"default.{tmp_path.name}"
    table.upsert(create_df(spark, ROW_SCHEMA, (1, 35)), ["key"])
    table.upsert(create_df(spark, ROW_SCHEMA, (None, 1)), ["key"])
    before = table.state()
    register_partitions(table, name)
    assert table.state() == before
    assert collect_sorted(spark.table(name)) == [
        (1, 35, 3),
        (2, 20, 2),
        (None, 1, None),
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(spark.table(name).where("tens = 3"))
    assert re.search(r"PartitionFilters: [^]]*= 3", plan)

    table.replace(create_df(spark, ROW_SCHEMA))
    register_partitions(table, name)
    assert spark.table(name).dtypes == [
        ("key", "bigint"),
        ("value", "bigint"),
        ("tens", "bigint"),
    ]
    assert spark.table(name).count() == 0


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_export_updates_catalog_only_on_success(spark, warehouse):
    warehouse.export("shop", "things", create_df(spark, ROW_SCHEMA, (1, 10)))
    warehouse.export("shop", "things", create_df(spark, ROW_SCHEMA, (2, 20)))
    with pytest.raises(Exception, match="stopped"):
        warehouse.export(
            "shop", "things", failing(create_df(spark, ROW_SCHEMA, (3, 30)))
        )
    assert collect_sorted(spark.sql("SELECT * FROM shop.things")) == [(2, 20)]
    assert collect_sorted(
        warehouse.export("shop", "things", create_df(spark, "n int", (4,)))
    ) == [(4,)]


def test_export_with_schema_change_uses_single_alter_view(
    spark, warehouse, monkeypatch
):
    warehouse.export("shop", "changing", create_df(spark, ROW_SCHEMA, (1, 10)))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    warehouse.export("shop", "changing", create_df(spark, "n int", (4,)))
    assert [query.split()[:2] for query in statements] == [["ALTER", "VIEW"]]


def test_export_supports_relative_path_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "it's here"))
    for row in [(1, 10), (2, 20)]:
        assert collect_sorted(
            warehouse.export("nearby", "things", create_df(spark, ROW_SCHEMA, row))
        ) == [row]


def test_export_does_not_overwrite_managed_table(spark, warehouse):
    create_df(spark, ROW_SCHEMA, (1, 10)).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="default.precious"):
        warehouse.export("default", "precious", create_df(spark, "n int", (4,)))
    assert collect_sorted(spark.table("precious")) == [(1, 10)]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
            spark
        ) as scratch:
            assert scratch.save(spark.range(3)).count() == 3
            assert Path(scratch.location).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
