"""Instants, windows and calendar days (all in UTC unless a zone is given)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO-8601 instant; a naive value is read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(instant(value)).cast("timestamp")


def date_value(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def in_window(col: Column, since, until) -> Column:
    """Half-open instant window ``since <= col < until``; null never matches."""
    return (col >= ts_lit(since)) & (col < ts_lit(until))


def check_window(since, until) -> None:
    if instant(since) >= instant(until):
        raise ValueError("window start must be before its end")


def utc_day(col: Column) -> Column:
    return F.to_date(col)


def iso_instant_text(col: Column) -> Column:
    """ISO-8601 text with an explicit UTC offset, e.g. ``2026-01-02T03:04:05.000000+00:00``."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


# Relative date phrases and the number of days each reaches back.
RELATIVE_PHRASE_DAYS = {
    "7d": 7,
    "yesterday": 1,
    "last_week": 7,
    "last_month": 30,
    "last_quarter": 90,
    "last_year": 365,
}


def relative_window(phrase: str, as_of) -> tuple[dt.datetime, dt.datetime]:
    """``[midnight UTC of as_of's date minus N days, as_of)`` for a relative phrase."""
    end = instant(as_of)
    midnight = dt.datetime.combine(end.date(), dt.time(), tzinfo=dt.timezone.utc)
    return midnight - dt.timedelta(days=RELATIVE_PHRASE_DAYS[phrase]), end


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (exact difference, truncated toward zero)."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
