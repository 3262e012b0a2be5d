"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from tapehouse.functions.columns import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimeUnit = Literal["s", "ms"]

# Inclusive epoch millisecond bounds for the years 1 to 9999.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Regex components of an ISO-8601 timestamp.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - EPOCH)))


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed ``duration``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to an epoch-aligned ``interval`` boundary."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def ceil_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the first epoch-aligned ``interval`` boundary at or after ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(interval)))
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_utc_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for any other input."""
    is_well_formed = text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def millis_to_timestamp_sql(column: str) -> str:
    """Build SQL converting epoch milliseconds to a timestamp, or null outside years 1 to 9999."""
    min_ms, max_ms = _VALID_MILLIS_RANGE
    return f"CASE WHEN {column} BETWEEN {min_ms} AND {max_ms} THEN timestamp_millis({column}) END"


def iso_to_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO-8601 string, assuming UTC if it has no offset.

    A plain Spark cast would accept looser formats and apply the session time zone. Other formats
    and invalid dates return null.
    """
    text = f"trim({column})"
    with_offset = rf"""CASE
        WHEN {text} RLIKE r'^{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z' THEN {text} || 'Z'
        WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN {text} || 'T00:00:00Z'
    END"""
    with_seconds = rf"regexp_replace({with_offset}, r'^(.{{16}})(?!:)', '$1:00')"
    return f"try_cast({with_seconds} AS TIMESTAMP)"


def iso_to_timestamp(column: str) -> Column:
    """Return ``iso_to_timestamp_sql`` as a column expression."""
    return expr(iso_to_timestamp_sql(column))
