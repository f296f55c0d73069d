"""Strict string parsers. Input is not trimmed, and invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with `\z` rather than `$`, which would also accept a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
EPOCH_PATTERN = r"\A[0-9]{1,10}\z"
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(19[7-9][0-9]|2[0-9]{3}):([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_bigint(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as epoch seconds. Longer values are rejected as likely milliseconds."""
    return F.when(
        text.rlike(EPOCH_PATTERN), F.timestamp_seconds(text.try_cast("bigint"))
    )


def parse_log_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the years 1970 to 2999, formatted exactly as `dd/MM/yyyy:HH:mm:ss`."""
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso = F.concat(date, F.lit("T"), text.substr(12, 8), F.lit("Z"))
    return F.when(text.rlike(LOG_TIME_PATTERN), iso.try_cast("timestamp"))
