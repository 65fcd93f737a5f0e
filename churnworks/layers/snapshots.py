"""Point-in-time feature snapshots with outcome labels.

A snapshot includes only the orders and events that had both occurred and landed by the start of
its date, which prevents future data from leaking into model training.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import start_of_day
from churnworks.layers import gold, totals
from churnworks.operators.frames import union_all
from churnworks.schemas import FEATURES
from churnworks.session import run_concurrently
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize
from churnworks.sources.tables import Table

OUTCOME_DAYS = 30

_OUTCOME_COLUMN = "ordered_next_30_days"


def build_feature_snapshots(
    users: DataFrame, orders: DataFrame, events: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build user features as of each date, labelled by whether an order followed within 30 days.

    `users` has one silver row per user; silver `orders` and `events` must include `landed_at`. Rows
    are pre-aggregated by the first snapshot that includes them, and only those partial aggregates
    are replicated to later snapshots, so additional dates need no extra scan of the events.
    """
    dates = sorted(set(dates))
    order_partials = totals.to_order_partials(orders, keep=["landed_at"])
    order_partials = _with_first_snapshot_date(
        order_partials, "last_transaction", dates
    )
    event_partials = totals.to_event_partials(events, keep=["landed_at", "session_id"])
    event_partials = _with_first_snapshot_date(event_partials, "last_event", dates)
    outcomes = _build_outcome_partials(orders, dates)
    partials = union_all(
        [order_partials, event_partials, _new_sessions(event_partials), outcomes]
    )
    session_count = F.sum(F.zeroifnull("session_count")).alias("session_count")
    agg_exprs = [
        *totals.order_merge_exprs(),
        *totals.event_merge_exprs(),
        session_count,
    ]
    increments = partials.groupBy("user_id", "first_day").agg(
        *agg_exprs, F.max(_OUTCOME_COLUMN).alias(_OUTCOME_COLUMN)
    )

    # There is now at most one row per user and date, so the remaining steps need one shuffle by user.
    exploded_df = _explode_snapshot_dates(
        increments.repartition("user_id"), dates
    ).filter("snapshot_date >= first_day")
    outcome = F.count_if(F.expr(f"{_OUTCOME_COLUMN} AND first_day = snapshot_date")) > 0
    cumulative_df = (
        exploded_df.groupBy("user_id", "snapshot_date")
        .agg(*agg_exprs, outcome.alias(_OUTCOME_COLUMN))
        .filter("order_count > 0 AND event_count > 0")
        .transform(totals.with_platform)
        .join(users, "user_id")
    )
    # Recompute last_activity_date, as the value in the user record may postdate the snapshot.
    as_of_df = cumulative_df.withColumn(
        "last_activity_date", F.greatest("last_transaction", "last_event")
    )
    features = gold.with_recency(as_of_df, F.col("snapshot_date"))
    return features.select("snapshot_date", "user_id", *FEATURES, _OUTCOME_COLUMN)


class SnapshotTable:
    """Snapshots partitioned by date. Rewriting a date overwrites only that snapshot."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def replace(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite each of `dates` with its rows from `snapshots`, even if there are none."""
        materialized_df = materialize(snapshots.sortWithinPartitions("snapshot_date"))

        def overwrite_partition(day: date) -> None:
            partition_df = materialized_df.filter(F.col("snapshot_date") == day)
            Table(self._folder / day.isoformat()).replace(partition_df)

        run_concurrently(self._folder.spark, overwrite_partition, set(dates))

    def read(self) -> DataFrame:
        tables = [Table(self._folder / day) for day in self._folder.names()]
        return union_all(table.read() for table in tables if table.exists())


def _new_sessions(event_partials: DataFrame) -> DataFrame:
    """Return partials that count each session once, at the first snapshot with any of its events."""
    sessions = event_partials.filter("session_id IS NOT NULL").groupBy(
        "user_id", "session_id"
    )
    return sessions.agg(
        F.min("first_day").alias("first_day"), F.lit(1).alias("session_count")
    )


def _build_outcome_partials(orders: DataFrame, dates: list[date]) -> DataFrame:
    """Return a positive outcome partial for each order in a snapshot date's 30-day window."""
    days_after = F.date_diff(F.col("creation_date").cast("date"), "snapshot_date")
    outcomes = _explode_snapshot_dates(orders, dates).filter(
        days_after.between(0, OUTCOME_DAYS - 1)
    )
    return outcomes.selectExpr(
        "user_id", "snapshot_date AS first_day", f"true AS {_OUTCOME_COLUMN}"
    )


def _with_first_snapshot_date(
    partials: DataFrame, time_col: str, dates: list[date]
) -> DataFrame:
    """Keep partials landed by the last snapshot and add their first snapshot date as `first_day`."""
    eligible_dates = [
        F.when(
            (F.col(time_col) < start_of_day(day))
            & (F.col("landed_at") <= start_of_day(day)),
            F.lit(day),
        )
        for day in dates
    ]
    landed_df = partials.filter(F.col("landed_at") <= start_of_day(dates[-1]))
    return landed_df.withColumn("first_day", F.coalesce(*eligible_dates))


def _explode_snapshot_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    return df.withColumn("snapshot_date", F.explode(F.lit(dates)))
