"""Slowly changing dimension (SCD) Type 2 history: row versions with validity intervals."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from tallyhouse.functions.dates import literal
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.joins import mark_matches, skew_join
from tallyhouse.storage.scratch import Scratch

_NULL_VERSION_COLUMNS = (
    "CAST(NULL AS int) AS version_no",
    "CAST(NULL AS timestamp_ntz) AS valid_from",
    "CAST(NULL AS timestamp_ntz) AS valid_to",
)


class HistoryChanges(NamedTuple):
    """The input and newly opened versions, plus rejected source rows with a ``reason``.

    Each version has the source columns, ``version_no``, ``valid_from``, ``valid_to`` and a stable
    ``version_id``. ``is_superseded`` is true if this update added a newer version for the key.
    """

    versions: DataFrame
    rejects: DataFrame


def compute_history_changes(
    latest_df: DataFrame | None,
    source_df: DataFrame,
    key_columns: Sequence[str],
    scratch: Scratch,
    close_deleted_at: datetime | None = None,
) -> HistoryChanges:
    """Compute SCD Type 2 changes by comparing a source snapshot with each key's latest version.

    ``source_df`` must have ``updated_at``. A key with no open version gets one starting at that
    time. A newer ``updated_at`` closes the open version and opens the next. Keys deleted from the
    source are closed at ``close_deleted_at``, if given. Change timestamps are clamped to be no
    earlier than the key's previous change, so versions never overlap. Rows with a null key, a
    duplicate key or a null ``updated_at`` are rejected and leave the history unchanged.
    """
    df = source_df.selectExpr("*", *_NULL_VERSION_COLUMNS)
    if latest_df is not None:
        df = df.unionByName(latest_df.drop("version_id"))
    # Detect changes on a narrow projection and materialize them, so full rows are not shuffled as
    # long as few keys change.
    changes = scratch.save(
        _classify_key_changes(
            df.dropna(subset=list(key_columns)), key_columns, close_deleted_at
        )
    )

    versions = (
        skew_join(df, changes.where("turns_at IS NOT NULL"), key_columns, "left")
        .where("version_no IS NOT NULL OR turns_at IS NOT NULL")
        .selectExpr(
            *source_df.columns,
            "coalesce(version_no, next_version_no) AS version_no",
            "coalesce(valid_from, turns_at) AS valid_from",
            "if(valid_from IS NULL, NULL, coalesce(valid_to, turns_at)) AS valid_to",
            "(version_no < next_version_no) <=> true AS is_superseded",
        )
        .withColumn("version_id", surrogate_key(*key_columns, "version_no"))
    )
    return HistoryChanges(
        versions, _rejects(source_df, changes.where("is_repeated"), key_columns)
    )


def _classify_key_changes(
    df: DataFrame, key_columns: Sequence[str], close_deleted_at: datetime | None
) -> DataFrame:
    """Find duplicate and changed keys in the union of source rows and existing versions."""
    key_stats = df.groupBy(*key_columns).agg(
        expr("count_if(version_no IS NULL) AS source_rows"),
        expr("max(if(version_no IS NULL, updated_at, NULL)) AS source_updated_at"),
        expr(
            "max(if(version_no > 0 AND valid_to IS NULL, updated_at, NULL)) AS open_updated_at"
        ),
        expr("max(coalesce(valid_to, valid_from)) AS last_turned_at"),
        expr("coalesce(max(version_no), 0) AS last_version_no"),
    )
    is_newer = expr("open_updated_at IS NULL OR source_updated_at > open_updated_at")
    changed_at = when(expr("source_rows = 1") & is_newer, col("source_updated_at"))
    if close_deleted_at:
        is_deleted = expr("source_rows = 0 AND open_updated_at IS NOT NULL")
        changed_at = changed_at.when(is_deleted, literal(close_deleted_at))
    return (
        key_stats.withColumn("due_at", changed_at)
        .where("due_at IS NOT NULL OR source_rows > 1")
        .selectExpr(
            *key_columns,
            "source_rows > 1 AS is_repeated",
            "if(source_rows = 1, last_version_no + 1, NULL) AS next_version_no",
            "if(due_at < last_turned_at, last_turned_at, due_at) AS turns_at",
        )
    )


def _rejects(
    df: DataFrame, duplicate_keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    reason = (
        when(
            expr(" OR ".join(f"{column} IS NULL" for column in key_columns)), "null_key"
        )
        .when(col("is_repeated"), "repeated_key")
        .when(isnull("updated_at"), "undated")
    )
    return (
        mark_matches(
            df,
            duplicate_keys,
            {column: column for column in key_columns},
            "is_repeated",
        )
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .drop("is_repeated")
    )
