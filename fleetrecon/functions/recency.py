"""Recency text: format classification and parsing.

Check-in times arrive as text in two formats, ISO (``yyyy-MM-dd HH:mm:ss``) and US
(``M/d/yyyy h:mm:ss AM``).  Parsing builds the timestamp from its fields with
``try_make_timestamp_ntz``, so no time zone is ever involved and impossible dates give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrecon.functions.text import is_missing

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)\z"


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def _iso_time(c: Column) -> Column:
    hour = _part(c, ISO_PATTERN, 4)
    minute = _part(c, ISO_PATTERN, 5)
    second = _part(c, ISO_PATTERN, 6)
    ok = c.rlike(ISO_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            _part(c, ISO_PATTERN, 1), _part(c, ISO_PATTERN, 2), _part(c, ISO_PATTERN, 3),
            hour, minute, second.cast("decimal(8,6)"),
        ),
    )


def _us_time(c: Column) -> Column:
    hour12 = _part(c, US_PATTERN, 4)
    minute = _part(c, US_PATTERN, 5)
    second = _part(c, US_PATTERN, 6)
    pm = F.regexp_extract(c, US_PATTERN, 7) == F.lit("PM")
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    ok = c.rlike(US_PATTERN) & hour12.between(1, 12) & (minute <= 59) & (second <= 59)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            _part(c, US_PATTERN, 3), _part(c, US_PATTERN, 1), _part(c, US_PATTERN, 2),
            hour, minute, second.cast("decimal(8,6)"),
        ),
    )


def parse_recency(c: Column | str) -> Column:
    """Parsed time of an 'iso' or 'us' recency text, else NULL (timestamp_ntz)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_iso_time(c), _us_time(c))


def recency_format(c: Column | str) -> Column:
    """'missing', 'iso', 'us' or 'other'.  A text only counts as 'iso' or 'us' when its fields
    form a valid date and time."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(is_missing(c), "missing")
        .when(_iso_time(c).isNotNull(), "iso")
        .when(_us_time(c).isNotNull(), "us")
        .otherwise("other")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one timestamp_ntz to another, whatever the session's time zone."""
    gap = end - start
    hours = F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)
    minutes = hours.cast("long") * 60 + F.extract(F.lit("MINUTE"), gap)
    micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")
    return micros / F.lit(3.6e9)
