"""Source freshness checks based on the time since each source last received rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, when

from tallyhouse.functions.dates import literal, seconds_between
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.checks import ERROR, PASS, WARN
from tallyhouse.sources.reader import Sources


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age thresholds above which a source gets a warning or error status."""

    warn_after: timedelta
    error_after: timedelta


_MASTER_DATA_THRESHOLDS = FreshnessThresholds(
    warn_after=timedelta(days=180), error_after=timedelta(days=360)
)
# The error threshold is lower than the warning threshold, so these sources never warn.
_TRANSACTION_THRESHOLDS = FreshnessThresholds(
    warn_after=timedelta(days=180), error_after=timedelta(days=60)
)

FRESHNESS_THRESHOLDS = {
    "raw_region": _MASTER_DATA_THRESHOLDS,
    "raw_nation": _MASTER_DATA_THRESHOLDS,
    "raw_customer": _MASTER_DATA_THRESHOLDS,
    "raw_supplier": _MASTER_DATA_THRESHOLDS,
    "raw_part": _MASTER_DATA_THRESHOLDS,
    "raw_partsupp": _MASTER_DATA_THRESHOLDS,
    "raw_orders": _TRANSACTION_THRESHOLDS,
    "raw_lineitem": _TRANSACTION_THRESHOLDS,
}

# The day after the extract, plus two later dates to show which sources go stale without new loads.
DEFAULT_AS_OF_TIMES = (
    datetime(2025, 11, 21),
    datetime(2026, 2, 1),
    datetime(2026, 9, 1),
)


def build_freshness_report(
    sources: Sources, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the age and freshness status of each source at each of ``as_of_times``.

    A source with no ``loaded_at`` column is always fresh. Otherwise, an empty source is an error.
    """
    latest_loads_df = union_all(
        _get_latest_load(name, sources[name], thresholds)
        for name, thresholds in FRESHNESS_THRESHOLDS.items()
    )
    status = (
        when(expr("age_seconds IS NULL OR age_seconds > error_after"), ERROR)
        .when(expr("age_seconds > warn_after"), WARN)
        .otherwise(PASS)
    )
    return (
        latest_loads_df.withColumn("as_of", explode(array(*map(literal, as_of_times))))
        .withColumn("max_loaded_at", expr("if(is_tracked, max_loaded_at, as_of)"))
        .withColumn("age_seconds", seconds_between(col("max_loaded_at"), col("as_of")))
        .select(
            "as_of",
            "table_name",
            "max_loaded_at",
            "age_seconds",
            status.alias("status"),
        )
    )


def _get_latest_load(
    table_name: str, df: DataFrame, thresholds: FreshnessThresholds
) -> DataFrame:
    has_loaded_at = "loaded_at" in df.columns
    if not has_loaded_at:
        df = df.where("false").selectExpr("CAST(NULL AS timestamp_ntz) AS loaded_at")
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{has_loaded_at} AS is_tracked",
        "max(loaded_at) AS max_loaded_at",
        f"{thresholds.warn_after.total_seconds():.0f} AS warn_after",
        f"{thresholds.error_after.total_seconds():.0f} AS error_after",
    )


def check_source_freshness(
    spark: SparkSession,
    source: str,
    as_of_times: Sequence[datetime] = DEFAULT_AS_OF_TIMES,
) -> DataFrame:
    """Report the freshness of the extracted sources at the given times, assuming no new loads."""
    return build_freshness_report(Sources(spark, source), as_of_times)
