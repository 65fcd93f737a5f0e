"""Event, click and distinct user counts per hour and platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import HOUR, epoch_seconds, from_epoch_seconds
from churnworks.operators.frames import union_all
from churnworks.session import run_concurrently
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable, Table
from churnworks.streaming import admission
from churnworks.streaming.dedup import drop_local_duplicates
from churnworks.streaming.runner import write_stream_to_table


def track_hourly_activity(
    events: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Upsert hourly counts from raw events; return the counts and the rejected events.

    The stream must be ordered by `landed_at`. An hour's state is evicted once no accepted event can
    update it, so state is retained for about a week.
    """
    hourly_table = KeyedTable(folder / "hours", ["hour_start", "platform"])
    rejected_table = Table(folder / "refused_events")
    jobs = [
        (
            _hourly_counts(admission.filter_accepted_events(events)),
            folder / "counting",
            hourly_table,
        ),
        (admission.filter_rejected_events(events), folder / "refusing", rejected_table),
    ]
    run_concurrently(folder.spark, lambda job: write_stream_to_table(*job), jobs)
    return hourly_table.read(), rejected_table.read()


def _hourly_counts(events: DataFrame) -> DataFrame:
    hour = admission.seconds_to_event_time(
        F.floor(epoch_seconds(F.col("time")) / HOUR) * HOUR
    )
    hourly_events = events.withColumn("hour", hour)
    watermark = "hour", f"{admission.MAX_DELAY_SECONDS + HOUR} seconds"

    is_click = F.col("action").eqNullSafe("click").alias("is_click")
    all_events = hourly_events.select("hour", "platform", is_click).withWatermark(
        *watermark
    )
    visitors = hourly_events.select("hour", "platform", "user_id").filter(
        F.col("user_id").isNotNull()
    )
    distinct_visitors = (
        drop_local_duplicates(visitors).withWatermark(*watermark).dropDuplicates()
    )
    counts = (
        union_all([all_events, distinct_visitors])
        .groupBy("hour", "platform")
        .agg(
            F.count("is_click").alias("event_count"),
            F.count_if("is_click").alias("click_count"),
            F.count("user_id").alias("user_count"),
        )
    )
    hour_start = from_epoch_seconds(admission.event_time_to_seconds("hour")).alias(
        "hour_start"
    )
    return counts.select(
        hour_start, "platform", "event_count", "click_count", "user_count"
    )
