"""Daily aggregates over trailing windows and validity periods.

Instead of being exploded to every day it covers, each row emits a positive delta on its first day
and a negative delta after its last. A running sum of the deltas gives the daily values. That sum
processes at most one row per day and group, regardless of input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, expr, lead, least, lit

from tallyhouse.timeline import Calendar


@dataclass(frozen=True)
class TrailingWindow:
    """A trailing window covering the interval ``(day - length, day]``.

    The length is either ``months``, clamped to the end of a shorter month, or ``days``. If neither
    is set, the window is unbounded.
    """

    months: int = 0
    days: int = 0

    def expiry(self, day: Column) -> Column:
        """Return the first date whose window no longer includes ``day``, or null if unbounded."""
        if self.months:
            shifted_day = add_months(day, self.months)
            was_clamped = F.day(shifted_day) < F.day(day)
            return date_add(shifted_day, was_clamped.cast("int"))
        return date_add(day, self.days) if self.days else lit(None).cast("date")


ALL_TIME = TrailingWindow()


def compute_daily_active_totals(
    periods: DataFrame, by: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Count the periods active on each calendar day and sum their amounts.

    ``periods`` has the columns ``by``, ``amount``, ``starts_on`` and ``ends_before`` (null if
    open-ended). The result has ``date_day``, ``by``, the active count ``in_force`` and the total
    ``amount``, which is null if all active amounts are null. Days with no active period are omitted.
    """
    start_date = f"DATE '{calendar.start}'"
    end_date = f"DATE '{calendar.end}'"
    deltas = (
        periods.where("starts_on IS NOT NULL")
        .selectExpr(
            *by,
            "amount",
            f"greatest(starts_on, {start_date}) AS starts_on",
            f"least(ends_before, {end_date}) AS ends_before",
        )
        .where("starts_on < ends_before")
        .selectExpr(*by, "stack(2, starts_on, 1, amount, ends_before, -1, -amount)")
        .toDF(*by, "step_day", "step", "amount")
        .groupBy(*by, "step_day")
        .agg(
            expr("sum(step) AS in_force"),
            expr("sum(if(amount IS NULL, 0, step)) AS with_amount"),
            expr("sum(amount) AS amount"),
        )
    )
    window = Window.partitionBy(*by).orderBy("step_day")
    running_sums = {
        name: F.sum(name).over(window) for name in ("in_force", "with_amount", "amount")
    }
    return (
        deltas.withColumns(
            running_sums | {"next_step_day": lead("step_day").over(window)}
        )
        .where("in_force > 0")
        .selectExpr(
            "explode(sequence(step_day, date_sub(next_step_day, 1))) AS date_day",
            *by,
            "in_force",
            "if(with_amount > 0, amount, NULL) AS amount",
        )
    )


def trailing_sums(
    events: DataFrame, by: Sequence[str], window: TrailingWindow, calendar: Calendar
) -> DataFrame:
    """Return the trailing sum of ``value`` as ``amount`` for each day whose window has events.

    ``events`` has the columns ``by``, ``date_day`` and ``value``.
    """
    daily_totals = events.groupBy(*by, "date_day").agg(F.sum("value").alias("amount"))
    day = col("date_day")
    periods = daily_totals.withColumns(
        {"starts_on": day, "ends_before": window.expiry(day)}
    )
    return compute_daily_active_totals(periods, by, calendar).drop("in_force")


def trailing_distinct_counts(
    events: DataFrame, by: Sequence[str], window: TrailingWindow, calendar: Calendar
) -> DataFrame:
    """Like ``trailing_sums``, but ``amount`` is the exact count of distinct non-null values.

    Each occurrence counts until it leaves the window or the value occurs again, so a value is
    counted only once on any day. Events are first deduplicated per group, value and day.
    """
    occurrences = events.select(*by, "value", "date_day").distinct()
    day = col("date_day")
    next_occurrence = lead(day).over(Window.partitionBy(*by, "value").orderBy(day))
    periods = occurrences.withColumns(
        {
            "starts_on": day,
            "ends_before": least(window.expiry(day), next_occurrence),
            "amount": expr("int(value IS NOT NULL)"),
        }
    )
    return compute_daily_active_totals(periods, by, calendar).drop("in_force")
