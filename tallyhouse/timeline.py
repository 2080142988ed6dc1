"""Source extract timestamps and the reporting calendar.

Jobs never read the system clock. Each takes its as-of time as an argument so that reruns are
deterministic; this module defines the defaults for those arguments.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

# Extraction time of the raw tables and the schedule of the weekly incremental loads that followed.
EXTRACTED_AT = datetime(2025, 11, 20, 12)
EXTRACTED_ON = EXTRACTED_AT.date()
LOAD_INTERVAL = timedelta(weeks=1)
LAST_LOAD = 3

# Range of the reporting calendar relative to the run date.
YEARS_BACK = 5
DAYS_AHEAD = 30


def get_load_time(load_no: int) -> datetime:
    """Return the end time of an incremental load. Load 0 is the initial extract."""
    return EXTRACTED_AT + load_no * LOAD_INTERVAL


@dataclass(frozen=True)
class Calendar:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def around(cls, as_of: date) -> "Calendar":
        """Return the reporting calendar for the run date ``as_of``."""
        year = as_of.year - YEARS_BACK
        day = min(as_of.day, monthrange(year, as_of.month)[1])
        return cls(date(year, as_of.month, day), as_of + timedelta(days=DAYS_AHEAD))

    @property
    def days(self) -> int:
        return (self.end - self.start).days
