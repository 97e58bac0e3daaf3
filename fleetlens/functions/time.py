"""Timestamp parameters and event-time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# RFC 3339 date-time with seconds, optional fraction and a mandatory offset;
# 'T' and 'Z' may be lower case.
RFC3339 = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"

# Naive date-time as clients send it: 'YYYY-MM-DDTHH:MM:SS' with an optional fraction.
NAIVE_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def to_utc_text(value: str | dt.datetime) -> str:
    """Normalise a parameter to 'YYYY-MM-DD HH:MM:SS.ffffff' in UTC.

    Naive datetimes and strings without an offset are taken as UTC.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, str):
        parsed = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
        return to_utc_text(parsed)
    raise ValueError(f"not a timestamp: {value!r}")


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal in UTC (the session time zone is UTC)."""
    return F.lit(to_utc_text(value)).cast("timestamp")


def minus_seconds(value: str | dt.datetime, seconds: float) -> Column:
    """``value - seconds`` as a timestamp literal, computed on the driver once."""
    if seconds < 0:
        raise ValueError("seconds must not be negative")
    base = dt.datetime.fromisoformat(to_utc_text(value))
    return ts_lit(base - dt.timedelta(seconds=seconds))


def rfc3339_to_timestamp(text: Column) -> Column:
    """Parse RFC 3339 text to a UTC instant truncated to microseconds.

    Returns null for text that is not RFC 3339 (including leap seconds and a
    space instead of 'T').
    """
    # Spark's own cast knows offsets up to 18 hours only, so the local time is read as UTC and moved.
    parts = F.upper(text)
    local = F.regexp_replace(parts, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "Z").try_cast("timestamp")
    sign = F.when(F.substring(parts, -6, 1) == "-", 1).otherwise(-1)
    hours, minutes = F.substring(parts, -5, 2).try_cast("int"), F.substring(parts, -2, 2).try_cast("int")
    moved = F.timestamp_micros(F.unix_micros(local) + sign * (hours * 60 + minutes).cast("long") * 60_000_000)
    return F.when(text.rlike(RFC3339), F.when(parts.endswith("Z"), local).when((hours < 24) & (minutes < 60), moved))


def naive_to_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS[.fraction]' as UTC, else null."""
    return F.when(text.rlike(NAIVE_DATETIME), text.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def epoch_window_end(ts: Column, interval_s: int) -> Column:
    """End of the ``[start, start + interval)`` window aligned to 1970-01-01 UTC."""
    size = F.lit(int(interval_s) * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, size) + size)
