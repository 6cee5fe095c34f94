"""Time helpers: epoch milliseconds to UTC day, hour and minute text.

Days are ``yyyy-MM-dd`` and hours two-digit ``00``-``23`` strings, the keys of
every daily and hourly table.  All formatting uses the session time zone, which
the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "HH"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

# Epoch milliseconds that still fit a microsecond timestamp; anything outside
# yields null instead of an overflow error.
_MAX_MS = 9_000_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to TIMESTAMP, null when out of range."""
    ms = _col(ms)
    return F.when(F.abs(ms) < F.lit(_MAX_MS), F.timestamp_millis(ms))


def day_of_ms(ms: Column | str) -> Column:
    """UTC day ``yyyy-MM-dd`` of epoch milliseconds."""
    return F.date_format(ms_to_timestamp(ms), DAY_FORMAT)


def hour_of_ms(ms: Column | str) -> Column:
    """Two-digit UTC hour ``00``-``23`` of epoch milliseconds."""
    return F.date_format(ms_to_timestamp(ms), HOUR_FORMAT)


def minute_of_ms(ms: Column | str) -> Column:
    """UTC minute ``yyyy-MM-dd HH:mm`` of epoch milliseconds."""
    return F.date_format(ms_to_timestamp(ms), MINUTE_FORMAT)


def time_parts(ms: Column | str) -> dict[str, Column]:
    """Day, hour and minute text of epoch milliseconds, keyed by name."""
    return {"day": day_of_ms(ms), "hour": hour_of_ms(ms), "minute": minute_of_ms(ms)}


def epoch_ms(ts: Column | str) -> Column:
    """TIMESTAMP to epoch milliseconds, truncating microseconds."""
    return F.unix_millis(_col(ts))


def day_of_timestamp(ts: Column | str) -> Column:
    """UTC day text of a TIMESTAMP."""
    return F.date_format(_col(ts), DAY_FORMAT)


def previous_day(day: Column | str) -> Column:
    """The calendar day before a ``yyyy-MM-dd`` day, as text."""
    return F.date_format(F.date_sub(F.to_date(_col(day), DAY_FORMAT), 1), DAY_FORMAT)


def next_day(day: Column | str) -> Column:
    """The calendar day after a ``yyyy-MM-dd`` day, as text."""
    return F.date_format(F.date_add(F.to_date(_col(day), DAY_FORMAT), 1), DAY_FORMAT)


def clock_parts(now: Column | None = None) -> dict[str, Column]:
    """Day and hour of the wall clock (or of ``now``), the dashboard's default day."""
    now = F.current_timestamp() if now is None else now
    return {"day": F.date_format(now, DAY_FORMAT), "hour": F.date_format(now, HOUR_FORMAT)}


def split_create_time(create_time: Column | str) -> dict[str, Column]:
    """``yyyy-MM-dd HH:mm:ss`` text to its day (before the space) and two-digit hour."""
    parts = F.split(_col(create_time), " ", 2)
    return {"day": F.get(parts, 0), "hour": F.substring(F.get(parts, 1), 1, 2)}


def hours_of_day() -> list[str]:
    """The 24 hour keys ``00``-``23``."""
    return [f"{h:02d}" for h in range(24)]
