"""``lag`` and ``lead`` for skewed keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lead, struct


def add_adjacent_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` of the adjacent rows per key.

    ``block`` must split the sort order into contiguous ranges of bounded size. Neighbours are first
    resolved within each block. Only each block's first and last rows are then windowed across
    blocks, so no single task has to sort all rows of a key.
    """
    payload = struct(*columns)
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(payload).over(block_window),
            "next": lead(payload).over(block_window),
        }
    )
    interior_block = expr("if(previous IS NULL OR next IS NULL, NULL, _block)")
    boundary_window = Window.partitionBy(key, interior_block).orderBy(*order_by)
    return df.withColumns(
        {
            "previous": coalesce("previous", lag(payload).over(boundary_window)),
            "next": coalesce("next", lead(payload).over(boundary_window)),
        }
    ).drop("_block")
