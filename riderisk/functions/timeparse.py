"""Tolerant date and time readers for the raw CSV texts.

Trip files use three timestamp styles over the years and the collision export
two date styles.  Each reader matches the exact text shape first and then
parses with a ``try_`` function, so impossible dates become NULL instead of
failing the job, and no time zone is ever applied: all values are wall-clock
``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional fraction, of which microseconds are kept.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
BEYOND_MICROSECONDS = r"(\.\d{6})\d+$"
# M/d/yyyy H:mm:ss or M/d/yyyy H:mm, one or two digits for month, day and hour.
US_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"
US_DATE_PART = r"^(\d{1,2})/(\d{1,2})/(\d{4})"
# Collision dates: M/d/yyyy or yyyy-MM-dd; collision times: H:mm.
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
CLOCK_TIME = r"^(\d{1,2}):(\d{1,2})$"


def _us_timestamp(text: Column) -> Column:
    """Read the wall clock after putting the date's numbers in the order of a plain cast."""
    return F.regexp_replace(text, US_DATE_PART, "$3-$1-$2").try_cast("timestamp_ntz")


def parse_trip_timestamp(text: Column) -> Column:
    """Read a trip start or end time in any of the three styles, else NULL."""
    # The pattern is chosen by the text's shape, so a valid time never pays
    # for a failed parse attempt.
    return (F.when(text.rlike(ISO_TIMESTAMP), F.regexp_replace(text, BEYOND_MICROSECONDS, "$1").try_cast("timestamp_ntz"))
            .when(text.rlike(US_TIMESTAMP), _us_timestamp(text)))


def parse_crash_date(text: Column) -> Column:
    """Read ``M/d/yyyy`` or ``yyyy-MM-dd`` as a DATE, else NULL."""
    return (F.when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy"))
            .when(text.rlike(ISO_DATE), text.try_cast("date")))


def crash_timestamp(crash_date: Column, time_text: Column) -> Column:
    """The collision date at its ``H:mm`` clock time; NULL if either is unreadable."""
    clock = F.split(time_text, ":")
    hour, minute = (F.get(clock, F.lit(i)).try_cast("int") for i in range(2))
    return F.when(time_text.rlike(CLOCK_TIME) & crash_date.isNotNull(),
                  F.try_make_timestamp_ntz(F.year(crash_date), F.month(crash_date), F.day(crash_date), hour, minute, F.lit(0)))


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` with the fraction kept."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def epoch_micros(value: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), value)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds between the two times after truncating both to the second."""
    second = F.lit(1_000_000)
    return F.floor(epoch_micros(end) / second) - F.floor(epoch_micros(start) / second)


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(value: Column) -> Column:
    """Full English weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(value, "EEEE")


def month_start(value: Column) -> Column:
    """First day of the calendar month as a DATE."""
    return F.trunc(F.to_date(value), "month")
