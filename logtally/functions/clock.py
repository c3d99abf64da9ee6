"""Time of day, interval numbers and interval labels.

Log lines carry a clock time and no date. The reports turn it into
milliseconds since midnight, cut the day into tumbling intervals of ``n``
seconds counted from midnight, and label an interval by the minutes and
seconds of its start (the hour is dropped on purpose, so intervals an hour
apart share a label and are told apart by their number).

All arithmetic is exact integer arithmetic on longs and never overflows, so it
behaves the same with and without ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable time: optional blanks, then h:m:s.f with 1 to 9 digits per field.
# Text after it is ignored; fields are not range-checked (25:61:00.000 is
# 93,660,000 ms) and a one-digit fraction is that many milliseconds.
CLOCK = r"^[ \t]*([0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}\.[0-9]{1,9})"

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
MS_PER_SECOND = 1_000


def clock_text(time_text: Column) -> Column:
    """The clock that a time text starts with, or '' if it is unreadable."""
    return F.regexp_extract(time_text, CLOCK, 1)


def ms_of_day(time_text: Column) -> Column:
    """Milliseconds since midnight of a time text, or NULL if it is unreadable."""
    return ms_of_clock(clock_text(time_text))


def ms_of_clock(clock: Column) -> Column:
    """Milliseconds since midnight of a ``clock_text``, or NULL if that is empty.

    The text is used several times; jobs that read the clock of every line
    take it as a column of its own first, so that the search runs once.
    """
    hours = F.substring_index(clock, ":", 1)
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1)
    seconds = F.substring_index(F.substring_index(clock, ".", 1), ":", -1)
    fraction = F.substring_index(clock, ".", -1)
    total = (
        hours.try_cast("long") * MS_PER_HOUR
        + minutes.try_cast("long") * MS_PER_MINUTE
        + seconds.try_cast("long") * MS_PER_SECOND
        + fraction.try_cast("long")
    )
    return F.when(clock != "", total)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Exact floor division of a long column by a positive integer constant or column."""
    if not isinstance(divisor, Column):
        if divisor < 1:
            raise ValueError("divisor must be positive")
        divisor = F.lit(divisor)
    divisor = divisor.cast("long")
    # ``div`` divides whole numbers as such, rounding towards zero.
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def bucket_of(ms: Column, interval_seconds: int) -> Column:
    """Interval number from midnight: floor(ms / (1000 * n))."""
    check_interval(interval_seconds)
    return floor_div(ms, 1000 * interval_seconds)


def interval_label(bucket: Column, interval_seconds) -> Column:
    """'mm:ss' of the interval start t = bucket * n seconds, hour dropped.

    Minutes are floor(t / 60) mod 60 and seconds t mod 60, both non-negative,
    so bucket -1 with n = 2 reads '59:58'. ``interval_seconds`` may be an int
    or a column (saved counts carry the interval of the run that wrote them).
    Only t mod 3600 matters, and it is taken from the factors mod 3600, so
    huge buckets cannot overflow.
    """
    n = interval_seconds if isinstance(interval_seconds, Column) else F.lit(interval_seconds)
    in_hour = F.pmod(F.pmod(bucket, F.lit(3600)) * F.pmod(n.cast("long"), F.lit(3600)), F.lit(3600))
    minute = ((in_hour - F.pmod(in_hour, F.lit(60))) / 60).cast("int")
    second = F.pmod(in_hour, F.lit(60)).cast("int")
    return F.concat(
        F.lpad(minute.cast("string"), 2, "0"), F.lit(":"), F.lpad(second.cast("string"), 2, "0")
    )


def check_interval(interval_seconds) -> int:
    """Reject interval lengths the reports cannot use (None, bools, below 1)."""
    if isinstance(interval_seconds, bool) or not isinstance(interval_seconds, int):
        raise ValueError(f"interval_seconds must be an integer, got {interval_seconds!r}")
    if interval_seconds < 1:
        raise ValueError(f"interval_seconds must be at least 1, got {interval_seconds}")
    return interval_seconds


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(floor_div(micros, 86_400_000_000).cast("int"))
