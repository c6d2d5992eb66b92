"""Timestamp parsing and calendar fields that do not depend on the session zone.

Calendar fields are computed from the instant's microseconds since the epoch,
so ``hour``, ``weekday`` and ``month`` are always those of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# XES date values: ISO date and time, optional fraction of 1-6 digits, then 'Z' or an offset.
ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_instant(text: Column, fraction_digits: str = "1,6") -> Column:
    """Instant of an ISO time with an explicit offset; null when malformed or impossible.

    A fraction of a second may be missing, else it has ``fraction_digits``: a number or a range.
    """
    pattern = ISO_OFFSET_PATTERN.replace("1,6", fraction_digits)
    return F.when(
        text.rlike(pattern), F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT))
    )


def parse_utc_text(text: Column, fmt: str) -> Column:
    """Instant of a wall-clock time written in UTC, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(fmt + " XXX"))


def parse_local_text(text: Column, fmt: str, zone: str) -> Column:
    """Instant of a wall-clock time written in the time zone ``zone``; null for one that clocks skip in spring."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(fmt + " VV"))
    # A skipped time is read as another one, which the clock in ``zone`` then shows.
    return F.when(F.from_utc_timestamp(instant, zone) == parse_utc_text(text, fmt), instant)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def _unix_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of the instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of the instant in UTC: 1 is Monday, 7 is Sunday."""
    # 1970-01-01 was a Thursday (ISO weekday 4).
    return (F.pmod(_unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_month(ts: Column) -> Column:
    """Month 1-12 of the instant in UTC."""
    return F.month(utc_date(ts))


def utc_month_text(ts: Column) -> Column:
    """'yyyy-MM' of the instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
