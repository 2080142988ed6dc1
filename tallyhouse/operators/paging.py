"""Deterministic pagination with the same cost at any offset, without sorting or writing the table.

Sampled boundaries split the sort order into ranges, and the rows in each range are counted. A range
that overlaps no requested page is collapsed into one weighted row. This repeats until few rows
remain.
"""

from collections.abc import Sequence
from itertools import count
from operator import le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    exists,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import JSON_TIMESTAMP_OPTIONS

EDGES_PER_PASS = 1000
# Maximum rows, in addition to the requested pages, left for the final single-task sort.
SORTED_ROWS = 100_000


def pages(rows: DataFrame, size: int, offsets: Sequence[int]) -> DataFrame:
    """Return ``size`` rows after each offset, with ``page_offset`` and a 1-based ``position``.

    Rows are ordered by the first column, nulls last. The other columns break ties, so a row is on
    the same page in every read.
    """
    if size < 1 or not offsets or min(offsets) < 0:
        raise ValueError("a page needs a positive size and an offset of zero or more")
    page_offsets = lit(sorted(set(offsets)))
    fields = (
        f"`{name}` IS NULL AS n{i}, `{name}` AS v{i}"
        for i, name in enumerate(rows.columns)
    )
    weighted = rows.selectExpr(f"struct({', '.join(fields)}) AS key", "1L AS copies")
    for seed in count():
        weighted, unresolved_count = _merge_resolved_ranges(
            weighted, page_offsets, size, seed
        )
        if unresolved_count <= SORTED_ROWS + size * len(offsets):
            break

    first, last = _page_overlap_bounds(col("page_offset"), size)
    values = (col(f"key.v{i}").alias(name) for i, name in enumerate(rows.columns))
    return (
        weighted.selectExpr(
            "*", "sum(copies) OVER (ORDER BY key ROWS UNBOUNDED PRECEDING) AS last"
        )
        .withColumn("page_offset", explode(page_offsets))
        .where(first <= last)
        .select(
            "page_offset", explode(sequence(first, last)).alias("position"), *values
        )
    )


def _page_overlap_bounds(offset: Column, size: int) -> tuple[Column, Column]:
    """Return the inclusive bounds of a page's overlap with ``copies`` rows ending at ``last``."""
    offset = offset.cast("bigint")
    return greatest(expr("last - copies"), offset) + 1, least("last", offset + size)


def _merge_resolved_ranges(
    df: DataFrame, page_offsets: Column, size: int, seed: int
) -> tuple[DataFrame, int]:
    """Collapse each range that overlaps no page or contains only identical rows.

    Return the reduced DataFrame and the row count of the unresolved ranges.
    """
    bucketed_df = df.withColumn("range", _assign_key_range(df, seed))
    overlaps_page = exists(
        page_offsets, lambda offset: le(*_page_overlap_bounds(offset, size))
    )
    ranges_df = (
        bucketed_df.groupBy("range")
        .agg(
            F.min("key").alias("key"),
            F.max("key").alias("top"),
            F.sum("copies").alias("copies"),
        )
        .selectExpr("*", "sum(copies) OVER (ORDER BY range) AS last")
        .select(
            "range",
            "key",
            "copies",
            (overlaps_page & expr("key != top")).alias("is_open"),
        )
    )
    range_stats = ranges_df.toArrow()
    unresolved_ranges = range_stats.filter(range_stats["is_open"])
    resolved_df = df.sparkSession.createDataFrame(range_stats).where("NOT is_open")
    unresolved_df = bucketed_df.where(
        col("range").isin(unresolved_ranges["range"].to_pylist())
    )
    reduced_df = unresolved_df.select(df.columns).union(resolved_df.select(df.columns))
    return reduced_df, sum(unresolved_ranges["copies"].to_pylist())


def _assign_key_range(df: DataFrame, seed: int) -> Column:
    """Assign range IDs by binary search over sampled boundaries. Each boundary is its own range."""
    sample_df = df.orderBy(xxhash64(lit(seed), "key")).limit(EDGES_PER_PASS)
    bounds_df = sample_df.select(collect_set("key").alias("edges"))
    bounds_json = bounds_df.select(to_json("edges", JSON_TIMESTAMP_OPTIONS)).first()[0]
    bounds = sort_array(
        from_json(
            lit(bounds_json), bounds_df.schema[0].dataType, JSON_TIMESTAMP_OPTIONS
        )
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) < col("key"), index + step).otherwise(
            index
        )

    def to_range_id(index: Column) -> Column:
        return 2 * index + get(bounds, index).eqNullSafe(col("key")).cast("int")

    steps = lit([1 << bit for bit in reversed(range(EDGES_PER_PASS.bit_length()))])
    return aggregate(steps, lit(0), advance, to_range_id)
