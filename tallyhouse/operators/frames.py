"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyhouse.operators.schemas import to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with the given schema from a few literal rows, such as run results.

    Unlike ``createDataFrame``, this starts no Python workers, and Spark knows the result is small.
    """
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_json = lit(json.dumps(records, default=datetime.isoformat))
    parsed = from_json(
        records_json, f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def materialize_small_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on the driver so it is computed only once.

    Use only for results that do not grow with the data, such as one row per check or month.
    """
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
