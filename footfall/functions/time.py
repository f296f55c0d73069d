"""Time arithmetic on epoch microseconds, so that results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The shop's business day is the calendar day at UTC+8.
SHOP_UTC_OFFSET = 8 * HOUR


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def timestamp_lit(epoch_micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros))


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    """Add `delta` to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return micros_between(start, end) / to_micros(SECOND)


def period_number(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length period containing `ts`. Period 0 starts at the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(length))


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index.cast("bigint") * to_micros(length))


def window_end(ts: Column | str, size: timedelta) -> Column:
    """Return the end of the tumbling window containing `ts`. The start is inclusive and the end is exclusive."""
    return period_start(period_number(ts, size) + 1, size).alias("window_end")


def utc_day(ts: Column | str) -> Column:
    """Return the calendar date of `ts` in UTC."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int")).alias("utc_day")


def local_day(ts: Column | str, utc_offset: timedelta = SHOP_UTC_OFFSET) -> Column:
    """Return the calendar date of `ts` at a fixed UTC offset."""
    return utc_day(shift_timestamp(ts, utc_offset)).alias("local_day")


def local_hour(ts: Column | str, utc_offset: timedelta = SHOP_UTC_OFFSET) -> Column:
    """Return the hour of day (0 to 23) of `ts` at a fixed UTC offset."""
    return (
        F.pmod(period_number(shift_timestamp(ts, utc_offset), HOUR), F.lit(24))
        .cast("int")
        .alias("local_hour")
    )


def utc_text(ts: Column | str) -> Column:
    """Format `ts` in UTC as `yyyy-MM-dd HH:mm:ss`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.lit(SECOND) * period_number(ts, SECOND)).cast("string")
