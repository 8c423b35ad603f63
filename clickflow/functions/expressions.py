"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation. Time arithmetic is done on
microseconds since the epoch, which makes every result independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_UNITS = {
    "us": 1,
    "microsecond": 1,
    "microseconds": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "milliseconds": 1_000,
    "s": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3600 * MICROS_PER_SECOND,
    "hour": 3600 * MICROS_PER_SECOND,
    "hours": 3600 * MICROS_PER_SECOND,
    "d": 86400 * MICROS_PER_SECOND,
    "day": 86400 * MICROS_PER_SECOND,
    "days": 86400 * MICROS_PER_SECOND,
}

_DURATION = re.compile(r"^\s*(-?\d+)\s*([a-z]+)\s*$")

# Valid range of a Spark timestamp: 0001-01-01 00:00:00 to 9999-12-31 23:59:59 UTC,
# in whole seconds since the epoch.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def duration_micros(value) -> int:
    """Turn ``'5 seconds'``, ``'15m'``, ``timedelta`` or an int (microseconds) into microseconds."""
    if isinstance(value, _dt.timedelta):
        return int(round(value.total_seconds() * MICROS_PER_SECOND))
    if isinstance(value, int):
        return value
    match = _DURATION.match(str(value).lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"not a duration: {value!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def from_micros(us) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(_col(us))


def floor_div(value, divisor: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return F.floor(_col(value) / F.lit(divisor)).cast("long")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(micros(ts), 86400 * MICROS_PER_SECOND).cast("int"))


def window_start(ts, size) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``ts``."""
    size_us = duration_micros(size)
    return from_micros(floor_div(micros(ts), size_us) * F.lit(size_us))


def equals_exactly(column, value: str) -> Column:
    """Case-sensitive, untrimmed equality that is false (not NULL) for NULL input."""
    return F.coalesce(_col(column) == F.lit(value), F.lit(False))


def is_view(behavior="behavior") -> Column:
    """A page view is a behaviour of exactly ``'pv'``; ``'PV'``, ``' pv'`` and NULL are not."""
    return equals_exactly(behavior, "pv")


# URL suffixes of static assets that page rankings leave out; the test is case-sensitive,
# so '.PNG', '.jpg' and '.js?v=3' stay.
STATIC_ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def is_static_asset(url="url", suffixes=STATIC_ASSET_SUFFIXES) -> Column:
    """True when the URL ends exactly in one of ``suffixes``."""
    col = _col(url)
    test = F.lit(False)
    for suffix in suffixes:
        test = test | F.coalesce(col.endswith(suffix), F.lit(False))
    return test


def _strict_integer(col: Column, kind: str) -> Column:
    # \A and \z anchor at the very ends: Java's '$' would also accept a trailing line break.
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast(kind))


def parse_integer(text, kind: str = "long") -> Column:
    """Parse plain decimal text (optional minus sign, digits only) into ``kind``.

    Any other text, surrounding spaces included, and values that do not fit the type
    give NULL instead of an error.
    """
    return _strict_integer(_col(text), kind)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Timestamp of whole epoch seconds, NULL when outside the valid timestamp range."""
    return F.when(
        seconds.between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND)),
        F.timestamp_seconds(seconds),
    )


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts, date_pattern: str = "yyyy-MM-dd") -> Column:
    """``<date> HH:mm:ss`` text of a timestamp in UTC, whatever the session time zone.

    The date part uses ``date_pattern`` (for example ``yyyy/MM/dd`` or ``dd/MM/yyyy``);
    formatting a DATE does not depend on the session zone, and the time of day is
    computed from epoch microseconds.
    """
    us = micros(ts)
    day_us = 86400 * MICROS_PER_SECOND
    seconds = floor_div(us - floor_div(us, day_us) * F.lit(day_us), MICROS_PER_SECOND)
    clock = F.format_string(
        "%02d:%02d:%02d", (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"), (seconds % 60).cast("int")
    )
    return F.concat(F.date_format(utc_day(ts), date_pattern), F.lit(" "), clock)


def window_label(start, end) -> Column:
    """``[start--end]`` label of a window, both ends as UTC ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(F.lit("["), utc_text(start), F.lit("--"), utc_text(end), F.lit("]"))
