"""Sessionization and inactivity alerts, based on the gaps between each customer's events.

Both jobs require the raw event stream to be ordered by `landed_at`.
"""

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.times import (
    DAY,
    epoch_seconds,
    from_epoch_seconds,
    start_of_day,
)
from churnworks.operators.joins import with_keys_of
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize
from churnworks.sources.tables import KeyedTable, Table
from churnworks.streaming import admission
from churnworks.streaming.runner import (
    write_stream_to_table,
    has_committed_batch,
    checkpoint_folder,
)

SESSION_GAP_SECONDS = 1_800
INACTIVITY_SECONDS = 30 * DAY

_ACTIVITY_PERIOD_COLUMNS = ["user_id", "started_at", "ended_at"]


def track_sessions(
    events: DataFrame,
    folder: Folder,
    max_pause: int = SESSION_GAP_SECONDS,
    until: date | None = None,
) -> DataFrame:
    """Group each customer's accepted events into sessions with gaps of at most `max_pause` seconds.

    A session is appended to the closed table once no accepted event can change it. Until then it
    stays in the state store, where a late event may extend it or merge it with another session.
    Each run ends by writing a snapshot of these open sessions. Events after the start of the day
    `until` are ignored.
    """
    user_events = admission.filter_accepted_events(events).filter(
        F.col("user_id").isNotNull()
    )
    if until is not None:
        user_events = user_events.filter(F.col("time") <= start_of_day(until))
    event_time = admission.seconds_to_event_time(epoch_seconds(F.col("time")))
    windows = (
        user_events.select("user_id", event_time.alias("instant"))
        .withWatermark("instant", f"{admission.MAX_DELAY_SECONDS + 1} seconds")
        .groupBy("user_id", F.session_window("instant", f"{max_pause} seconds"))
        .count()
    )
    closed_table = Table(folder / "closed")
    open_table = Table(folder / "open")
    write_stream_to_table(
        _windows_to_sessions(windows, max_pause), folder, closed_table
    )
    if not has_committed_batch(folder):
        return closed_table.read()
    state = folder.spark.read.format("statestore").load(checkpoint_folder(folder).path)
    open_table.replace(_windows_to_sessions(state.select("value.*"), max_pause))
    return closed_table.read().unionByName(open_table.read())


def track_inactivity(
    events: DataFrame,
    folder: Folder,
    until: date | None = None,
    silence: int = INACTIVITY_SECONDS,
) -> DataFrame:
    """Return an alert per gap of at least `silence` seconds, with the customer's return time, if any.

    The cutoff is the start of the day `until`, and later events are ignored. Without `until`, alerts
    are evaluated as of the current time. Inactivity is the gap between two activity periods, which
    are sessions with a maximum gap below `silence`, so a late event inside a gap retracts its alert.

    Each activity period's alert is stored in advance and returned once it is due. A run therefore
    rewrites only the customers whose activity periods changed; elapsed time alone causes no rewrites.
    """
    periods = track_sessions(events, folder, silence - 1, until)
    closed_table = Table(folder / "closed")
    alerts_table = KeyedTable(folder / "alerts", ["user_id"])
    new_commits = list(
        takewhile(
            lambda commit_no: not alerts_table.has(commit_no),
            closed_table.live_commits()[::-1],
        )
    )
    if new_commits:
        if alerts_table.exists():
            recent = closed_table.read_commits(new_commits).drop("commit_no")
            recent = recent.unionByName(Table(folder / "open").read())
            changed_users = recent.join(
                alerts_table.read(only=recent), _ACTIVITY_PERIOD_COLUMNS, "anti"
            ).select("user_id")
            periods = with_keys_of(periods, materialize(changed_users), ["user_id"])
        alerts_table.upsert(_with_alerts(periods, silence), new_commits[0])

    cutoff = F.localtimestamp() if until is None else start_of_day(until)
    due_alerts = alerts_table.read().filter(F.col("alert_at") <= cutoff)
    return due_alerts.select(
        "user_id", F.col("ended_at").alias("last_seen"), "alert_at", "returned_at"
    )


def _with_alerts(periods: DataFrame, inactivity_seconds: int) -> DataFrame:
    # A customer's activity periods are at least `inactivity_seconds` apart, so window partitions are small.
    returned_at = F.lead("started_at").over(
        Window.partitionBy("user_id").orderBy("started_at")
    )
    alert_at = F.col("ended_at") + F.make_dt_interval(secs=F.lit(inactivity_seconds))
    return periods.select(
        *_ACTIVITY_PERIOD_COLUMNS,
        alert_at.alias("alert_at"),
        returned_at.alias("returned_at"),
    )


def _windows_to_sessions(windows: DataFrame, max_pause: int) -> DataFrame:
    start, end = (
        admission.event_time_to_seconds(f"session_window.{bound}")
        for bound in ("start", "end")
    )
    return windows.select(
        "user_id",
        from_epoch_seconds(start).alias("started_at"),
        from_epoch_seconds(end - max_pause).alias("ended_at"),
        F.col("count").alias("event_count"),
    )
