"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of an ISO date or time read as UTC."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(round(value.timestamp() * MICROS_PER_SECOND))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for an ISO text read as UTC."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def window_start(c: str | Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned, half-open window of ``seconds`` holding the timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    period = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("long") * MICROS_PER_SECOND
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, period))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))
