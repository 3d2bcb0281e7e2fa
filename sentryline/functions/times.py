"""Time parsing and formatting that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def parse_utc(text: Column, layouts: list[str]) -> Column:
    """Read ``text`` as a UTC time in the first layout that fits exactly.

    A zone suffix is appended so the result is the same instant whatever the
    session zone; text in no layout, or naming an impossible date, is NULL.
    """
    stamped = F.concat(text, F.lit("+0000"))
    tries = [F.try_to_timestamp(stamped, F.lit(layout + "Z")) for layout in layouts]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def parse_utc_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss``, or the same with a ``T``, as a UTC time; NULL if it has another form or no such time exists."""
    fits = text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z")
    return F.when(fits, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_text(ts: Column) -> Column:
    """Format a time as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC in jobs)."""
    return F.date_format(ts, TEXT_LAYOUT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two times in seconds, microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A time truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
