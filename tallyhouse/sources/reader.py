"""Read source tables from a directory or the catalog."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.schemas import to_ddl, require_schema
from tallyhouse.sources.changes import apply_changes
from tallyhouse.sources.schemas import CHANGE_LOGS, SCHEMAS
from tallyhouse.storage.files import Folder

Reader = DataFrameReader | DataStreamReader

CATALOG_PREFIX = "catalog:"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")


class MissingSourceError(LookupError):
    """Raised when a source is undeclared or not found at its expected location."""


@dataclass(frozen=True)
class Sources:
    """A snapshot of the source tables as of CDC load ``load_no``.

    ``location`` is either a directory with a Parquet file or subdirectory (``<table>.parquet`` or
    ``<table>``) per source, or ``catalog:<schema>`` to read the tables from the session catalog.
    """

    spark: SparkSession
    location: str
    load_no: int = 0

    def __getitem__(self, name: str) -> DataFrame:
        """Read only a source's declared columns. Raises if any is missing or incompatible."""
        df = self._open(self.spark.read, name)
        if self.load_no and name in CHANGE_LOGS:
            change_log = CHANGE_LOGS[name]
            changes = self[change_log.name].where(f"load_no <= {self.load_no:d}")
            df = apply_changes(df, changes, change_log.key)
        return df

    def stream(self, name: str, options: Mapping[str, object]) -> DataFrame:
        """Read a source as a stream of incoming files."""
        return self._open(self.spark.readStream.options(**options), name)

    @property
    def state_name(self) -> str:
        """The name of the run that processes this snapshot."""
        return f"load-{self.load_no}"

    def stamp(self, name: str) -> str:
        """Return a source fingerprint that changes with ``load_no`` or when files are replaced."""
        files = sorted(self[name].inputFiles())
        last_file_mtime = files and Folder(self.spark, unquote(files[-1])).modified_at(
            ""
        )
        return repr((self.load_no, files, last_file_mtime))

    def after_load(self, load_no: int) -> "Sources":
        return replace(self, load_no=load_no)

    def states(self, last_load: int) -> Iterator["Sources"]:
        """Iterate over the initial snapshot and the snapshot after each CDC load."""
        return map(self.after_load, range(last_load + 1))

    def _open(self, reader: Reader, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise MissingSourceError(f"{name} is not a declared source")
        if str(self.location).startswith(CATALOG_PREFIX):
            return self._open_table(reader, name)
        return self._open_files(reader, name)

    def _open_table(self, reader: Reader, name: str) -> DataFrame:
        table = f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        if not self.spark.catalog.tableExists(table):
            raise MissingSourceError(
                f"source {name} is missing: there is no table {table}"
            )
        _require_compatible_schema(name, dict(self.spark.table(table).dtypes))
        casts = (
            f"CAST({col} AS {dtype}) AS {col}" for col, dtype in SCHEMAS[name].items()
        )
        return reader.table(table).selectExpr(*casts)

    def _open_files(self, reader: Reader, name: str) -> DataFrame:
        folder = Folder(self.spark, self.location)
        for entry in (f"{name}.parquet", name):
            modified_at = folder.modified_at(entry)
            if modified_at is None:
                continue
            if actual_schema := _read_parquet_schema(
                self.spark, folder / entry, modified_at
            ):
                _require_compatible_schema(name, actual_schema)
            elif isinstance(reader, DataFrameReader):
                # A stream can wait for its first file, but a batch load would interpret an empty
                # directory as all rows having been deleted.
                continue
            # The streaming file source accepts a single file only if the path is a glob.
            return reader.schema(to_ddl(SCHEMAS[name])).parquet(folder / f"{{{entry}}}")
        raise MissingSourceError(f"source {name} is missing from {self.location}")


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> dict[str, str]:
    """Read the Parquet footer schema. This runs a Spark job, so it is cached until files change."""
    try:
        columns = spark.read.parquet(path).dtypes
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    # UTC-adjusted timestamps are read as timestamp_ntz with the same wall-clock value.
    return {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in columns
    }


def _require_compatible_schema(name: str, actual: Mapping[str, str]) -> None:
    """Require every declared column to exist with a compatible type. Extra columns are ignored."""
    expected = SCHEMAS[name]
    upcast_schema = {
        column: expected[column] if _is_safe_upcast(dtype, expected[column]) else dtype
        for column, dtype in actual.items()
        if column in expected
    }
    require_schema(name, expected, upcast_schema)


def _is_safe_upcast(from_type: str, to_type: str) -> bool:
    """Return whether numeric type ``from_type`` can be widened losslessly to ``to_type``."""
    if from_type in _INTEGER_TYPES and to_type in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(from_type) <= _INTEGER_TYPES.index(to_type)
    from_match = _DECIMAL_PATTERN.fullmatch(from_type)
    to_match = _DECIMAL_PATTERN.fullmatch(to_type)
    if not (from_match and to_match):
        return False
    precision, scale, to_precision, to_scale = map(
        int, from_match.groups() + to_match.groups()
    )
    return scale <= to_scale and precision - scale <= to_precision - to_scale
