"""Key, replicate and number rows by their content, so that task retries are deterministic.

Nothing here relies on an id column, row order or partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    substring,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from tallyhouse.functions.dates import JSON_TIMESTAMP_OPTIONS

COPIES_PER_TASK = 50_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(
    rows: DataFrame, struct: Column, packed_in: str | None = None
) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many filters and projections use its fields.
    If ``packed_in`` names a struct column, its fields are kept instead of the top-level columns.
    """
    fields = inline(array(struct))
    prefix = f"{packed_in}." if packed_in else ""
    passthrough_cols = (
        rows.select(f"{prefix}*").drop(*rows.select(fields).columns).columns
    )
    return rows.select(
        *(f"{prefix}`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def serialize_row() -> Column:
    """Serialize the whole row to JSON. Rows that differ in any column produce different strings."""
    return to_json(F.struct("*"), JSON_TIMESTAMP_OPTIONS)


def row_key() -> Column:
    """Return a 128-bit hash of the whole row, aliased as ``row_key``."""
    digest = unhex(substring(sha2(serialize_row(), 256), 1, 32))
    # Make the key non-nullable, or joins would compute it a second time for their null check.
    return coalesce(digest, lit(b"")).alias("row_key")


def pack_rows_with_key(rows: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``row_key``."""
    return rows.select(row_key(), F.struct("*").alias("row"))


def explode_copies(counts: DataFrame) -> DataFrame:
    """Explode a row with a ``row_key`` and n ``copies`` into n rows with a zero-based ``copy`` index.

    Rows with more than ``COPIES_PER_TASK`` copies are chunked and repartitioned first to avoid skew.
    """
    is_large = col("copies") > COPIES_PER_TASK
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_TASK))
    chunked_df = counts.where(is_large).withColumn("first", explode(chunk_starts))
    unchunked_df = counts.where(~is_large & (col("copies") > 0)).withColumn(
        "first", lit(0)
    )
    chunk_end = least(col("first") + COPIES_PER_TASK, "copies") - 1
    return (
        unchunked_df.unionByName(chunked_df.repartition("row_key", "first"))
        .withColumn("copy", explode(sequence("first", chunk_end).cast("array<bigint>")))
        .drop("first", "copies")
    )


def repeat_rows(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Replicate each distinct row by the number of ``copies`` that ``counts`` has for its key.

    The result has ``row_key``, ``row`` and ``copy``. Rows are deduplicated before the shuffle, so
    the join has no hot key.
    """
    distinct_df = pack_rows_with_key(rows).dropDuplicates(["row_key"])
    return explode_copies(
        distinct_df.join(counts.select("row_key", "copies"), "row_key")
    )


def with_offset(
    rows: DataFrame, size: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size`` over the preceding rows in each group.

    Rows are ordered by their ``band`` column and then by ``order_cols``. Each window partition
    holds either one band's rows or one total per band, so groups can be arbitrarily large.
    """
    band_keys = [*group_cols, "band"]
    group_window = Window.partitionBy(*group_cols).orderBy("band")
    band_offsets = (
        rows.groupBy(*band_keys)
        .agg(F.sum(size).alias("total"))
        .select(
            *band_keys,
            (F.sum("total").over(group_window) - col("total")).alias("offset"),
        )
    )
    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("offset") + F.sum(size).over(band_window) - col(size)
    return rows.join(band_offsets, band_keys).withColumn("offset", offset)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
