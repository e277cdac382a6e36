"""Time arithmetic that does not depend on the session time zone.

All values are derived from microseconds since the epoch, so a day or an hour is a UTC
day or hour whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_div(micros: Column, unit: int) -> Column:
    # integer floor division that also rounds negative values down
    return (micros - F.pmod(micros, F.lit(unit))).cast("long") / F.lit(unit)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = _floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = _floor_div(F.unix_micros(ts), _MICROS_PER_HOUR).cast("long")
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return _floor_div(micros_between(start, end), _MICROS_PER_SECOND).cast("long")
