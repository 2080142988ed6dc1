"""Date and time expressions whose results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    expr,
    hour,
    inline,
    lit,
    make_dt_interval,
    month,
    struct,
    trunc,
    year,
)

DATE_GRAINS = ("day", "week", "month", "quarter", "year")
GRAINS = ("hour", *DATE_GRAINS)

# JSON options that preserve full timestamp precision, regardless of the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def literal(value: object) -> Column:
    """Like ``lit``, but convert a datetime to ``timestamp_ntz`` to preserve its wall-clock time."""
    if isinstance(value, datetime):
        return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return lit(value)


def period_start(moment: Column, grain: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the given grain. Weeks start on Monday.

    ``date_trunc`` is avoided because it converts through the session time zone, which shifts
    timestamps that fall in a daylight-saving gap.
    """
    day = moment.cast("date")
    if grain == "hour":
        return day.cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))
    return day if grain == "day" else trunc(day, grain)


def explode_periods(day: Column) -> Column:
    """Explode a date into (``grain``, ``period_start``) rows for week, month, quarter and year."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in DATE_GRAINS
        if grain != "day"
    ]
    return inline(array(*periods))


def next_midnight(moment: Column) -> Column:
    """Round a ``timestamp_ntz`` up to a date. Exact midnight keeps its own date."""
    return date_add((moment - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("bigint")


def months_since(day: Column, origin: Column) -> Column:
    """Return the number of calendar months from ``origin`` to ``day``."""
    return (year(day) - year(origin)) * 12 + month(day) - month(origin)
