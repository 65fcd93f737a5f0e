"""Event-time validation for the streaming jobs.

An event is accepted if its timestamp falls within the week up to its landing time. In a stream
ordered by landing time, no accepted event is therefore more than a week behind an earlier arrival,
so a one-week watermark drops none. A device clock that runs ahead never advances the watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import WEEK, with_parsed_time

MAX_DELAY_SECONDS = WEEK

# Watermarks start at the Unix epoch. This whole-week offset shifts even year 1 past it.
_EPOCH_OFFSET_SECONDS = 104_000 * WEEK


def seconds_to_event_time(seconds: Column) -> Column:
    """Convert epoch seconds, possibly negative, to an offset timestamp usable with a watermark."""
    return F.timestamp_seconds(seconds + _EPOCH_OFFSET_SECONDS)


def event_time_to_seconds(event_time: Column | str) -> Column:
    """Convert an event time back to epoch seconds; the inverse of `seconds_to_event_time`."""
    return F.unix_seconds(event_time) - _EPOCH_OFFSET_SECONDS


def with_rejection_reason(events_df: DataFrame) -> DataFrame:
    """Add the parsed `time` and the rejection reason `refusal`, null for accepted events."""
    time = F.col("time")
    landed_at = F.col("landed_at")
    rejection_reason = (
        F.when(time.isNull(), "bad_time")
        .when(time > landed_at, "ahead_of_landing")
        .when(
            time < landed_at - F.make_dt_interval(secs=F.lit(MAX_DELAY_SECONDS)),
            "too_late",
        )
    )
    return with_parsed_time(events_df, "date").withColumn("refusal", rejection_reason)


def filter_accepted_events(events_df: DataFrame) -> DataFrame:
    return (
        with_rejection_reason(events_df)
        .filter(F.col("refusal").isNull())
        .drop("refusal")
    )


def filter_rejected_events(events_df: DataFrame) -> DataFrame:
    return (
        with_rejection_reason(events_df)
        .filter(F.col("refusal").isNotNull())
        .drop("time")
    )
