"""A Parquet table with atomic commits, so readers never see a partial write.

Overwriting a folder deletes the old data before the new data is durable. Instead, each write goes
to a new folder and is committed by replacing a small pointer file that lists the table's folders::

    data/_write=<id>/[<partition>=<value>/]    plain Parquet, immutable
    current.json

Updates are copy-on-write, so a read is a plain scan. A write that fails before the commit leaves
the table unchanged. A table supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.operators.joins import semi_join, build_key_range_filter, anti_join
from tallyhouse.operators.schemas import to_ddl, require_schema
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import Scratch

_POINTER_FILE = "current.json"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's default codec, Snappy, cannot compress hexadecimal keys and does little for amounts.
_COMPRESSION = "zstd"

# Keys removed from their partitions are broadcast only if their total size is within this limit.
BROADCAST_BYTES = 64 << 20
KEY_OVERHEAD_BYTES = 64


class Batch(NamedTuple):
    """The run ID of a streaming micro-batch. Batch numbers increase monotonically per stream."""

    stream: str
    number: int


Run = str | Batch | None
Recompute = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: ``column`` is derived from a SQL ``expression`` and hidden from reads.

    With ``sort_by``, a write rebalances each partition across tasks according to its size and sorts
    every file, breaking ties with ``then_by``. Without it, there is no shuffle.
    """

    column: str
    data_type: str
    expression: str
    sort_by: str | None = None
    then_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The SQL expression for a row's partition name, which is its value as a string."""
        return f"coalesce(string({self.column}), '{_NULL_PARTITION}')"


@dataclass(frozen=True)
class State:
    """The metadata in the pointer file: the table's data folders and the runs already applied.

    ``partitions`` maps each partition name to its folder. Appends go to consecutively numbered
    folders, and ``appends`` stores only the folder count per prefix. ``batches`` stores the last
    batch number per stream. This keeps the pointer file from growing with the number of batches.
    """

    schema: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, str] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)
    runs: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)

    def folders(self) -> list[str]:
        appended = (
            f"{name}-{n}" for name, count in self.appends.items() for n in range(count)
        )
        return [*self.partitions.values(), *appended]

    def without(self, names: Collection[str]) -> "State":
        remaining = {
            name: folder
            for name, folder in self.partitions.items()
            if name not in names
        }
        return replace(self, partitions=remaining)

    def has(self, run: Run) -> bool:
        if isinstance(run, Batch):
            return run.number <= self.batches.get(run.stream, -1)
        return run in self.runs

    def after(self, run: Run) -> "State":
        if run is None or self.has(run):
            return self
        if isinstance(run, Batch):
            return replace(self, batches=self.batches | {run.stream: run.number})
        return replace(self, runs=[*self.runs, run])


class Table:
    """A Parquet table stored at ``location``.

    Writes accept an optional ``run`` ID. Except for a full overwrite, a write is skipped if its run
    has already been applied, which makes job restarts and micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._folder = Folder(spark, location)
        self.name = self._folder.location.rpartition("/")[2]

    def exists(self) -> bool:
        return self._folder.exists(_POINTER_FILE)

    def state(self) -> State:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self._folder.location}")
        return State(**json.loads(self._folder.read_text(_POINTER_FILE)))

    def read(
        self, predicate: Column | None = None, state: State | None = None
    ) -> DataFrame:
        """Read a snapshot of the current or an earlier ``state``, unaffected by later writes.

        ``predicate`` filters on the partition column. Non-matching partitions are pruned.
        """
        state = state or self.state()
        df = self._scan(state, state.folders())
        return (df if predicate is None else df.where(predicate)).drop(*self._hidden())

    def read_spans(self, max_spans: int, state: State | None = None) -> list[DataFrame]:
        """Read the table as at most ``max_spans`` DataFrames, each covering adjacent partitions."""
        state = state or self.state()
        if state.appends or not state.partitions:
            return [self.read(state=state)]
        folders = [folder for _, folder in sorted(state.partitions.items())]
        span_size = ceil(len(folders) / max_spans)
        spans = (
            folders[start : start + span_size]
            for start in range(0, len(folders), span_size)
        )
        return [self._scan(state, span).drop(*self._hidden()) for span in spans]

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, pruning the scan by the first key column's range."""
        state = self.state()
        return _filter_matching_rows(self._scan(state, state.folders()), keys).drop(
            *self._hidden()
        )

    def replace(
        self,
        df: DataFrame,
        run: Run = None,
        recompute: Recompute = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the table's data and schema with ``df``.

        ``recompute`` recalculates derived columns row by row. It runs after the rebalance and sort,
        which keeps those columns out of shuffles and spills. With ``gather=False``, there is no
        shuffle, and each task writes a file to every partition it has rows for.
        """
        state = self.state() if self.exists() else State()
        output = self._placed(df)
        written = self._write_partitions(
            self._gathered(output) if gather else output, recompute
        )
        self.point_to(
            replace(state, schema=dict(df.dtypes), partitions=written, appends={}), run
        )

    def append(
        self, df: DataFrame, run: Run = None, recompute: Recompute = None
    ) -> None:
        """Append ``df``, creating the table if needed. Its schema must match the table's.

        See ``replace`` for ``recompute``.
        """
        state = self.require_fit(df)
        if state.has(run):
            return
        prefix, count = next(reversed(state.appends.items()), (None, 0))
        # An interrupted append leaves an uncommitted folder behind, so start a new series.
        if prefix is None or self._folder.exists(f"{prefix}-{count}"):
            prefix, count = _new_write_folder(), 0
        self._write(self._gathered(self._placed(df)), f"{prefix}-{count}", recompute)
        self.point_to(replace(state, appends=state.appends | {prefix: count + 1}), run)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        run: Run = None,
        delete: DataFrame | None = None,
        outdated: Column | None = None,
        recompute: Recompute = None,
    ) -> None:
        """Delete all existing rows whose key is in ``df`` or ``delete``, then insert ``df``.

        Only affected partitions are rewritten, and delete-only partitions are copied without a
        shuffle. Keys need not be unique, and key matching is null-safe. The inputs are read several
        times, so materialize them first if they are expensive to compute.

        Existing rows that match the ``outdated`` predicate are also deleted, regardless of key and
        before any join. The predicate may reference the partition column. ``recompute`` works as in
        ``replace`` and applies to the partitions that are rebalanced.
        """
        state = self.require_fit(df)
        if state.has(run):
            return
        if not state.folders():
            self.replace(df, run)
            return
        if state.appends:
            state = self.compact()
        keys = (
            df.select(*key)
            if delete is None
            else df.select(*key).union(delete.select(*key))
        )
        if self.partitioning:
            self._merge_partitions(
                state, self._placed(df), keys, run, outdated, recompute
            )
        else:
            retained = anti_join(
                _drop_outdated(self.read(state=state), outdated), keys.distinct()
            )
            self.replace(retained.unionByName(df), run, recompute)

    def replace_partitions(self, df: DataFrame, run: Run = None) -> None:
        """Overwrite the partitions present in ``df``, which must include the partition column."""
        state = self.require_fit(df.drop(*self._hidden()))
        if not state.has(run):
            self._swap(state, self._gathered(df), (), run)

    def compact(self) -> State:
        """Rewrite the table into a single write folder, unless it is already compacted."""
        state = self.state()
        if state.appends or len(set(map(_get_write_folder, state.folders()))) > 1:
            self.replace(self.read())
        return self.state()

    def location(self) -> str:
        """Return a folder of just the current rows for any Parquet reader, compacting if needed."""
        folders = self.compact().folders()
        return (
            self._folder / _get_write_folder(folders[0])
            if folders
            else self._empty_folder()
        )

    def locations(self) -> dict[str, list[str]]:
        """Map each active write folder to the names of its current partitions."""
        state = self.compact() if self.state().appends else self.state()
        names_by_folder = {}
        for name, folder in state.partitions.items():
            names_by_folder.setdefault(
                self._folder / _get_write_folder(folder), []
            ).append(name)
        return names_by_folder or {self._empty_folder(): [_NULL_PARTITION]}

    def point_to(self, state: State, run: Run = None) -> None:
        """Atomically commit ``state`` as the table's current state."""
        self._folder.replace_text(_POINTER_FILE, json.dumps(asdict(state.after(run))))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and failed writes, for a retention policy to expire."""
        used = set(self.state().folders())
        partly_used = set(map(_get_write_folder, used)) - used
        candidates = []
        for parent in (f"data/{name}" for name in self._folder.names("data/*")):
            subfolders = (
                self._folder.names(f"{parent}/*=*") if parent in partly_used else []
            )
            candidates += [f"{parent}/{name}" for name in subfolders] or [parent]
        return [self._folder / folder for folder in candidates if folder not in used]

    def require_fit(self, df: DataFrame) -> State:
        """Return the current state, raising ``SchemaError`` if ``df`` does not match its schema."""
        state = self.state() if self.exists() else State(dict(df.dtypes))
        require_schema(self.name, state.schema, dict(df.dtypes))
        return state

    def _hidden(self) -> dict[str, str]:
        return (
            {self.partitioning.column: self.partitioning.data_type}
            if self.partitioning
            else {}
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.partitioning:
            return df
        return df.withColumn(
            self.partitioning.column, expr(self.partitioning.expression)
        )

    def _scan(self, state: State, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(state.schema | self._hidden()))
        if self.partitioning and folders:
            reader = reader.option("basePath", self._folder / "data")
        return reader.parquet(*(self._folder / folder for folder in folders)).drop(
            "_write"
        )

    def _merge_partitions(
        self,
        state: State,
        df: DataFrame,
        keys: DataFrame,
        run: Run,
        outdated: Column | None,
        recompute: Recompute,
    ) -> None:
        def read_partitions(names: Collection[str]) -> DataFrame:
            return _drop_outdated(
                self._scan(state, [state.partitions[name] for name in names]), outdated
            )

        name_expr = f"{self.partitioning.name} AS name"
        key_expr = f"struct({', '.join(keys.columns)}) AS key"
        existing = self._scan(state, state.folders())
        updates = df.selectExpr(name_expr)
        current = _drop_outdated(existing, outdated)
        with ExitStack() as cleanup:
            if outdated is not None:
                updates = updates.union(existing.where(outdated).selectExpr(name_expr))
                # Most keys have only outdated rows. Materialize the rest so they can be broadcast.
                keys = cleanup.enter_context(Scratch(self.spark)).save(
                    _filter_candidate_keys(keys, current)
                )
            removals = (
                _filter_matching_rows(current, keys)
                .selectExpr(name_expr, key_expr)
                .persist()
            )
            cleanup.callback(removals.unpersist)
            to_merge, delete_only = _find_affected_partitions(removals, updates)
            to_merge &= state.partitions.keys()
            retained = anti_join(read_partitions(to_merge), keys.distinct())
            output = _apply_recompute(
                self._gathered(retained.unionByName(df)), recompute
            )
            if delete_only:
                delete_keys = removals.where(~col("name").isin(to_merge)).select(
                    "key.*"
                )
                output = output.unionByName(
                    anti_join(read_partitions(delete_only), broadcast(delete_keys))
                )
            self._swap(state, output, to_merge | delete_only, run)

    def _swap(
        self, state: State, df: DataFrame, replaced: Collection[str], run: Run
    ) -> None:
        retained = state.without(replaced).partitions
        self.point_to(
            replace(state, partitions=retained | self._write_partitions(df)), run
        )

    def _write_partitions(
        self, df: DataFrame, recompute: Recompute = None
    ) -> dict[str, str]:
        folder = _new_write_folder()
        self._write(df, folder, recompute)
        if not self.partitioning:
            return {"": folder}
        names = self._folder.names(f"{folder}/*=*")
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _gathered(self, df: DataFrame) -> DataFrame:
        if self.partitioning and self.partitioning.sort_by:
            return df.hint("rebalance", self.partitioning.column)
        return df

    def _write(self, df: DataFrame, folder: str, recompute: Recompute = None) -> None:
        spec = self.partitioning
        if spec and spec.sort_by:
            df = df.sortWithinPartitions(spec.column, spec.sort_by, *spec.then_by)
        _apply_recompute(df, recompute).write.parquet(
            self._folder / folder,
            partitionBy=list(self._hidden()),
            compression=_COMPRESSION,
        )

    def _empty_folder(self) -> str:
        """Write a schema-only folder, since an empty partitioned write produces no data files."""
        location = self._folder / _new_write_folder()
        partition_path = "".join(
            f"/{column}={_NULL_PARTITION}" for column in self._hidden()
        )
        self.read().write.parquet(location + partition_path)
        return location


def _apply_recompute(df: DataFrame, recompute: Recompute) -> DataFrame:
    return recompute(df).selectExpr(*df.columns) if recompute else df


def _drop_outdated(df: DataFrame, outdated: Column | None) -> DataFrame:
    return df if outdated is None else df.where(~outdated.eqNullSafe(True))


def _filter_matching_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    return semi_join(df.where(build_key_range_filter(keys, keys.columns[0])), keys)


def _filter_candidate_keys(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Return the keys whose first column occurs in ``df``, shuffling only its distinct values."""
    first_col = keys.columns[0]
    return semi_join(
        keys,
        df.where(build_key_range_filter(keys, first_col)).select(first_col).distinct(),
    )


def _find_affected_partitions(
    removals: DataFrame, updates: DataFrame
) -> tuple[set[str], set[str]]:
    """Return the partitions that need a shuffle, and delete-only ones whose keys can be broadcast.

    Both DataFrames have a partition ``name`` column; ``removals`` also has a ``key`` column.
    """
    size_expr = f"octet_length(string(key)) + {KEY_OVERHEAD_BYTES} AS bytes"
    changes = removals.selectExpr("name", size_expr).unionByName(
        updates, allowMissingColumns=True
    )
    stats = (
        changes.groupBy("name")
        .agg(F.sum("bytes"), expr("any(bytes IS NULL)"))
        .collect()
    )
    delete_bytes = {name: size for name, size, has_updates in stats if not has_updates}
    delete_only = (
        set(delete_bytes) if sum(delete_bytes.values()) <= BROADCAST_BYTES else set()
    )
    return {row.name for row in stats} - delete_only, delete_only


def _new_write_folder() -> str:
    return f"data/_write=w{uuid4().hex}"


def _get_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])
