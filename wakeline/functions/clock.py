"""UTC time expressions.

They operate on epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamp format of topic records: UTC, no zone suffix, always six fractional digits.
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_RECORD_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z"


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a timezone-aware datetime to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def hour_start(timestamp: datetime) -> datetime:
    return timestamp - (timestamp - EPOCH) % HOUR


def timestamp_lit(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(timestamp)))


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(interval))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding negative results down as well."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def slot_no(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time slot containing `timestamp`, counting slots of size `width` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def slot_start(index: Column | str, width: timedelta) -> Column:
    return F.timestamp_micros(
        (F.col(index) if isinstance(index, str) else index) * to_micros(width)
    )


def floor_to(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate `timestamp` to the start of its time slot, e.g. to the hour when `width` is `HOUR`."""
    return slot_start(slot_no(timestamp, width), width)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot_no(timestamp, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    return slot_start(F.unix_date(day).cast("bigint"), DAY)


def yyyymm(timestamp: Column | str) -> Column:
    """Return the year and month as an integer, e.g. 202501."""
    day = utc_day(timestamp)
    return F.year(day) * 100 + F.month(day)


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(slot_no(timestamp, HOUR), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def is_within_interval(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Check whether `end` is at most `interval` after `start`."""
    return micros_between(start, end) <= to_micros(interval)


def lag_ms() -> Column:
    """Return `consumed_at` minus `produced_at`, each truncated to milliseconds. Clock skew can make it negative."""
    return F.unix_millis("consumed_at") - F.unix_millis("produced_at")


def add_one_year(timestamp: Column | str) -> Column:
    """Add one calendar year, preserving the UTC time of day. 29 February maps to 28 February."""
    midnight = day_start(F.add_months(utc_day(timestamp), 12))
    return F.timestamp_micros(
        F.unix_micros(midnight)
        + F.pmod(F.unix_micros(timestamp), F.lit(to_micros(DAY)))
    )


def parse_record_time(text: Column) -> Column:
    """Parse `text` as `RECORD_TIME_FORMAT`, returning null for other formats or invalid timestamps."""
    return F.when(
        text.rlike(_RECORD_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
