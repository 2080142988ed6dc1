"""Apply a change data capture (CDC) log to a table.

Changes are ordered by ``load_no`` and then ``change_id``, regardless of arrival order. Operation
``D`` deletes a key; any other operation is an upsert that replaces all rows with that key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from tallyhouse.operators.joins import anti_join
from tallyhouse.sources.schemas import CHANGE_COLUMNS

CHANGE_ORDER = ("load_no", "change_id")


def is_delete() -> Column:
    """Return a predicate for delete operations. Only an upper-case ``D`` matches."""
    return col("op") == "D"


def _deduplicate_by_key(
    changes: DataFrame,
    key_columns: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in changes.columns if column not in key_columns]
    selected_row = agg_func(struct(*value_columns), struct(*CHANGE_ORDER)).alias(
        "chosen"
    )
    return (
        changes.groupBy(*key_columns)
        .agg(selected_row)
        .selectExpr(*key_columns, "chosen.*")
    )


def get_earliest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the earliest change per key from a batch or streaming DataFrame."""
    return _deduplicate_by_key(changes, key_columns, min_by)


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change per key from a batch or streaming DataFrame."""
    return _deduplicate_by_key(changes, key_columns, max_by)


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Filter out deletes and drop the CDC metadata columns."""
    return changes.where(~is_delete()).drop(*CHANGE_COLUMNS)


def apply_changes(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes. Unmatched rows are kept, including duplicates and null keys."""
    unchanged_df = anti_join(df, changes.select(*key_columns).distinct())
    return unchanged_df.unionByName(
        get_upsert_rows(get_latest_changes(changes, key_columns))
    )
