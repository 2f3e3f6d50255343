"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from lakemart.functions.text import (
    blank_to_null,
    decimal_text,
    equals_ignore_case,
    first_or_default,
    long_to_bytes,
)
from lakemart.functions.time import (
    day_parts,
    epoch_seconds_in_zone,
    exact_timestamp,
    hour_start,
    month_label,
    short_iso,
    time_of_day,
    utc_instant_to_wallclock,
    wall_text,
    wallclock_as_utc_instant,
)
from lakemart.functions.labels import label_name

__all__ = [
    "blank_to_null",
    "day_parts",
    "decimal_text",
    "epoch_seconds_in_zone",
    "equals_ignore_case",
    "exact_timestamp",
    "first_or_default",
    "hour_start",
    "label_name",
    "long_to_bytes",
    "month_label",
    "short_iso",
    "time_of_day",
    "utc_instant_to_wallclock",
    "wall_text",
    "wallclock_as_utc_instant",
]
