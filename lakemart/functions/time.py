"""Timestamp parsing, formatting and zone arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Text form 'yyyy-MM-dd HH:mm:ss', exactly.
SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_timestamp(text: str | Column, pattern: str = SECOND_PATTERN) -> Column:
    """Parse text of the exact form 'yyyy-MM-dd HH:mm:ss' to timestamp_ntz; anything else gives NULL.

    ISO ('T' separator), day-first or partial values and impossible dates
    (such as February 30th) are rejected rather than guessed.
    """
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def wall_text(ts: str | Column, start: int = 1, length: int = 19) -> Column:
    """Part of 'yyyy-MM-dd HH:mm:ss' of a timestamp_ntz, cut at whole seconds.

    Its text never passes through the session time zone, whose clock changes would move it.
    """
    return F.substring(_col(ts).cast("string"), start, length)


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return wall_text(ts, 1, 7)


def time_of_day(ts: str | Column) -> Column:
    """'HH:mm:ss' of a timestamp; fractions of a second are cut, not rounded."""
    return wall_text(ts, 12, 8)


def short_iso(text: Column, zero_suffix: str = ":00") -> Column:
    """ISO-8601 local text that omits zero seconds: '01:00:00' becomes '01:00'."""
    return F.regexp_replace(text, rf"{zero_suffix}\z", "")


def epoch_seconds_in_zone(ts_ntz: str | Column, zone: str) -> Column:
    """Epoch seconds of a wall-clock timestamp_ntz read as local time in ``zone``."""
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts_ntz))
    return F.timestamp_diff("SECOND", _epoch(), utc_wall)


def wallclock_as_utc_instant(ts_ntz: str | Column) -> Column:
    """The instant (timestamp) whose UTC rendering equals the given wall-clock time."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), _col(ts_ntz)))


def utc_instant_to_wallclock(ts: str | Column) -> Column:
    """Inverse of :func:`wallclock_as_utc_instant`: UTC wall-clock of an instant, as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())


def hour_start(ts_ntz: str | Column) -> Column:
    """Start of the wall-clock hour of a timestamp_ntz, as timestamp_ntz (no session time zone involved)."""
    t = _col(ts_ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_parts(ts: str | Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day strings of a timestamp."""
    return wall_text(ts, 1, 4).alias("year"), wall_text(ts, 6, 2).alias("month"), wall_text(ts, 9, 2).alias("day")
