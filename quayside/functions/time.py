"""Time buckets computed from epoch microseconds.

Pure integer arithmetic: independent of the session time zone, so batch,
hour and day boundaries are UTC everywhere, and fully code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cols import as_col

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_micros(ts, step_micros: int) -> Column:
    """Start of the tumbling bucket of ``step_micros`` (counted from the epoch) holding ``ts``."""
    us = F.unix_micros(as_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(int(step_micros))))


def batch_start(ts, seconds: float = 1) -> Column:
    """``ts`` truncated to its one-second (or ``seconds``-long) batch."""
    return floor_micros(ts, int(round(seconds * MICROS_PER_SECOND)))


def hour_start(ts) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    us = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds (bigint)."""
    return F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))


def seconds_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def millis_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(1000.0)


def utc_instant(value) -> Column:
    """A timestamp literal for ``value`` (datetime or ISO text); values without a zone are UTC.

    Independent of the session time zone, unlike casting text to a timestamp.
    """
    import datetime as dt

    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
