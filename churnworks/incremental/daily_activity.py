"""Daily event, customer and session counts, updated for late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import month_number, parse_time
from churnworks.operators.joins import filter_to_matching_periods, with_keys_of
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable, Table


class DailyActivity:
    """One row per event date; events without a valid timestamp are grouped under a null date.

    Distinct counts are not additive across batches, so each day's customers and sessions are
    stored, partitioned by month. A batch reads and replaces only the days it affects.
    """

    def __init__(self, folder: Folder):
        self._visits = Table(folder / "visits", partition_by=["month"])
        self._days = KeyedTable(folder / "days", ["event_date"])

    def apply(self, events: DataFrame, batch: int) -> None:
        event_date = parse_time("date").cast("date").alias("event_date")
        event_counts = events.groupBy(event_date, "user_id", "session_id").count()
        month = month_number(F.col("event_date"))
        self._visits.append(event_counts.withColumn("month", month), batch)

        batch_df = self._visits.read_batch(batch)

        def filter_to_batch_dates(existing_df: DataFrame) -> DataFrame:
            return with_keys_of(
                filter_to_matching_periods(existing_df, batch_df, ["month"]),
                batch_df,
                ["event_date"],
            )

        affected_visits = self._visits.read_with_related(batch, filter_to_batch_dates)
        daily_counts = affected_visits.groupBy("event_date").agg(
            F.sum("count").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.lit(batch).alias("refreshed_in"),
        )
        self._days.upsert(daily_counts, batch)

    def read(self) -> DataFrame:
        return self._days.read()
