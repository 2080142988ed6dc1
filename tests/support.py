"""Test helpers for writing small source tables and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, rand, when

from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.timeline import EXTRACTED_AT

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def write_source_file(
    path: Path, table: str, rows: Sequence[Mapping[str, object]]
) -> None:
    """Write rows to Parquet. ``loaded_at`` defaults to ``EXTRACTED_AT``, other columns to null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    timestamped_rows = [{"loaded_at": EXTRACTED_AT, **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(timestamped_rows, schema), path)


def write_sources(folder: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_source_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with a ``name type, name type`` schema without starting Python workers."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def failing(rows: DataFrame) -> DataFrame:
    """Simulate a mid-job failure with a DataFrame of the same schema that raises on evaluation."""
    return rows.where(when(rand() < 2, raise_error("stopped")).otherwise(True))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    )


def run_sql(source: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the source folder's tables registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str, query: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(source, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        if row != expected_row:
            assert row == tuple(_approx_if_float(value) for value in expected_row)


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]
