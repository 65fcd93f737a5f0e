"""Helpers for the feeds' `MM-dd-yyyy HH:mm:ss` format and for TIMESTAMP_NTZ arithmetic.

Spark's pattern-based parsing, formatting and truncation use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion, so results are
independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_TIMESTAMP_PATTERN = "^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time_sql(column: str) -> str:
    """Return the SQL expression for `parse_time`, for use in views."""
    quoted = sql_name(column)
    iso = f"concat(substr({quoted}, 7, 4), '-', substr({quoted}, 1, 5), substr({quoted}, 11))"
    well_formed = (
        f"octet_length({quoted}) = 19 AND {quoted} RLIKE '{_TIMESTAMP_PATTERN}'"
    )
    return f"CASE WHEN {well_formed} THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def parse_time(column: str) -> Column:
    """Parse a string column; return null unless it is a valid timestamp in the exact format."""
    return F.expr(parse_time_sql(column))


def with_parsed_time(df: DataFrame, column: str) -> DataFrame:
    """Add `parse_time(column)` as a `time` column for use in downstream filters.

    Spark inlines a computed column's expression into every filter that references it. Generator
    output can't be inlined, so using `explode` ensures the string is parsed only once.
    """
    return df.withColumn("time", F.expr(f"explode(array({parse_time_sql(column)}))"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a string that `parse_time` accepts."""
    iso = timestamp.cast("string")
    return F.concat(iso.substr(6, 5), F.lit("-"), iso.substr(1, 4), iso.substr(11, 9))


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of `day`."""
    return F.lit(day).cast("timestamp_ntz")


def days_before(as_of: Column, timestamp: Column) -> Column:
    """Count calendar days from `timestamp` to the date `as_of`; negative if it is after `as_of`."""
    return F.date_diff(as_of, timestamp.cast("date"))


def start_of_month(timestamp: Column) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return the month of `timestamp` as a yyyyMM integer, such as 202506."""
    day = timestamp.cast("date")
    return F.year(day) * 100 + F.month(day)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")
