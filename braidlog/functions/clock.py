"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from braidlog.functions.numbers import floor_div

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` from the epoch to ``timestamp``."""
    return floor_div(F.unix_seconds(timestamp), seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period of length ``seconds``."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)
