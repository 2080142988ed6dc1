"""Join helpers that tolerate skewed keys.

No helper forces a broadcast: Spark broadcasts a side only when it knows that side is small, and
shuffles otherwise. In a shuffle join, adaptive query execution (AQE) splits hot keys across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from tallyhouse.functions.dates import literal

_UNREACHABLE_PARTITION_COUNT = 10_000_000


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner so an adjacent join can split hot keys.

    AQE skips skew optimization when an input is already partitioned by the join key, as after an
    aggregation, or when the next operator relies on the join's partitioning. Coalescing to more
    partitions than exist avoids both cases without moving data.
    """
    return df.coalesce(_UNREACHABLE_PARTITION_COUNT)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side.

    Use for two tables that grow together: the larger is never sorted, so it cannot spill, and the
    smaller is never broadcast. Each build-side shuffle partition must fit in a task's memory.
    """
    return df.hint("shuffle_hash")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split hot keys even if ``right`` or the next step aggregates."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return allow_skew_split(left.join(allow_skew_split(right), join_keys, how))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``.

    Joining to this result and weighting sums by ``copies`` is equivalent to joining to the
    duplicate rows, but avoids the join fan-out.
    """
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def mark_matches(
    df: DataFrame, other: DataFrame, on: Mapping[str, str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether ``other`` has a row with the same join key.

    ``on`` maps columns of ``df`` to columns of ``other``. Null keys never match, and multiple
    matches do not duplicate rows.
    """
    keys_df = other.selectExpr(
        *(f"{right} AS {left}" for left, right in on.items())
    ).distinct()
    joined_df = skew_join(df, keys_df.withColumn(flag, lit(True)), list(on), "left")
    return joined_df.selectExpr(*df.columns, f"{flag} IS NOT NULL AS {flag}")


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is null or within its min/max range in ``keys_df``.

    Unlike a join, this filter is pushed down to the scan. When keys increase over time, looking up
    a batch of recent keys can then skip older files.
    """
    min_key, max_key = map(literal, keys_df.agg(F.min(column), F.max(column)).first())
    return col(column).between(min_key, max_key) | isnull(column)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    condition = reduce(
        and_, (expr(f"{name} <=> _wanted_{name}") for name in keys_df.columns)
    )
    return df.join(aliased_keys, condition, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``df`` with a null-safe match on all columns of ``keys_df``."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``df`` with no match in ``keys_df``, the complement of ``semi_join``."""
    return _filter_by_keys(df, keys_df, "left_anti")


def anti_join_small_batch(batch_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform an ``anti_join`` optimized for a batch much smaller than ``keys_df``.

    An anti join cannot broadcast its left side, so ``keys_df`` is first filtered by a semi join
    that can broadcast the batch. Only the matching keys are then shuffled.
    """
    batch_keys = batch_df.select(*keys_df.columns)
    matched_keys = semi_join(
        keys_df.where(build_key_range_filter(batch_keys, batch_keys.columns[0])),
        batch_keys,
    )
    return anti_join(batch_df, matched_keys.distinct())
