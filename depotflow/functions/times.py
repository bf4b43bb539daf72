"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions use intervals instead, so their
results don't depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, when

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `lit` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + interval(MICROSECOND) * micros


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the floored number of units from `start` to `end`; negative if `end` is earlier."""
    # `div` truncates toward zero, so subtract just under one unit to floor negative durations.
    floor_adjustment = when(end < start, interval(unit - MICROSECOND)).otherwise(
        interval(timedelta())
    )
    return call_function("div", end - start - floor_adjustment, interval(unit))


def floor_timestamp(timestamp: Column, step: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `step` since the Unix epoch."""
    one_microsecond = interval(MICROSECOND)
    micros = call_function("div", timestamp - timestamp_literal(EPOCH), one_microsecond)
    return timestamp - one_microsecond * pmod(micros, lit(step // MICROSECOND))
