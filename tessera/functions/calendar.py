"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def iso_weekday(d: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_c(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def hour_of_time_text(t: Column | str) -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` text; NULL when missing or unreadable."""
    return F.hour(F.try_to_timestamp(_c(t), F.lit("HH:mm:ss"))).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def epoch_to_instant(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_c(seconds))


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """The wall-clock time of an instant in zone ``tz``, for a UTC session."""
    return F.from_utc_timestamp(_c(ts), tz)


def local_date(ts: Column | str, tz: str) -> Column:
    return F.to_date(local_wall_clock(ts, tz))


def local_time_text(ts: Column | str, tz: str) -> Column:
    """``HH:mm:ss`` of an instant in zone ``tz``."""
    return F.date_format(local_wall_clock(ts, tz), "HH:mm:ss")
