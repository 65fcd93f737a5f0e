"""Tests for late data handling, restarts and failure recovery in streaming jobs."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from churnworks.modeling.scorecard import Scorecard, Term
from churnworks.operators.frames import create_local_df
from churnworks.schemas import EVENTS, ORDERS, USERS
from churnworks.sources.arrivals import read_records
from churnworks.sources.dataset import LINES_SCHEMA
from churnworks.sources.tables import Table
from churnworks.streaming import (
    attribution,
    cleaning,
    customers,
    dedup,
    hourly,
    sessions,
)
from churnworks.streaming.runner import OutOfOrderRowsError
from churnworks.streaming.waiting_orders import release_orders
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.records import (
    SimulatedInterrupt,
    parse_time,
    write_text_file,
    raw,
    settings,
    text,
)


class FeedStream:
    """A Parquet-backed streaming source for one feed that tests can append records to."""

    def __init__(self, folder, feed, **options):
        self._spark, self._feed = folder.spark, feed
        self._path = (folder / f"{feed.name}_inbox").create().path
        schema = raw(self._spark, feed).schema
        self.stream = (
            self._spark.readStream.schema(schema).options(**options).parquet(self._path)
        )

    def send(self, *records):
        raw(self._spark, self._feed, *records).coalesce(1).write.parquet(
            self._path, "append"
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def events(folder):
    return FeedStream(folder, EVENTS)


@pytest.fixture
def orders(folder):
    return FeedStream(folder, ORDERS)


@pytest.fixture
def stop_then_run(monkeypatch):
    """Interrupt a job between a table append and the checkpoint commit, then restart it."""
    original_append = Table.append

    def append_and_interrupt(table, df, batch):
        original_append(table, df, batch)
        raise SimulatedInterrupt

    def run_with_restart(job, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "append", append_and_interrupt)
            job(*args)
        return job(*args)

    return run_with_restart


def make_event(event_time, arrival_time=None, user="u", **fields):
    return {
        "user_id": user,
        "date": text(event_time),
        "landed_at": parse_time(arrival_time or event_time),
        **fields,
    }


def test_landed_files_are_streamed_with_arrival_time(folder):
    input_dir = folder / "events"
    write_text_file(
        input_dir,
        "file",
        ",".join(EVENTS.columns),
        f"u,,,{text('03-01 10:00')},,,",
        "too,few",
    )
    arrival_time = parse_time("03-01 10:00").replace(tzinfo=UTC).timestamp()
    os.utime((input_dir / "file").path, (arrival_time, arrival_time))
    sessions_df = sessions.track_sessions(
        read_records(input_dir, EVENTS), folder / "job"
    )
    assert_same_rows(
        sessions_df, [("u", parse_time("03-01 10:00"), parse_time("03-01 10:00"), 1)]
    )


def test_both_order_tables_recover_from_failure_between_writes(
    folder, orders, stop_then_run
):
    valid_order = {
        "user_id": "u",
        "transaction_date": text("03-01"),
        "amount": -5.0,
        "item_count": 1.0,
    }
    orders.send(valid_order, valid_order | {"transaction_date": "n/a", "amount": None})
    accepted_df, quarantined_df = stop_then_run(
        cleaning.clean_orders, orders.stream, folder
    )
    assert_same_rows(accepted_df.select("amount"), [(-5,)])
    assert_same_rows(
        quarantined_df.select("problem", "raw.transaction_date"), [("bad_time", "n/a")]
    )


def test_events_are_deduplicated_after_restart(folder, events, stop_then_run):
    events.send({"event_id": "e"}, {"event_id": "e"}, {"session_id": "e"})
    stop_then_run(dedup.store_distinct_events, events.stream, folder)
    events.send(
        {"event_id": "e", "landed_at": parse_time("12-01")},
        {"event_id": "e", "session_id": ""},
    )
    stored_df = dedup.store_distinct_events(events.stream, folder).select(
        "event_id", "session_id"
    )
    assert_same_rows(stored_df, [("e", None), (None, "e"), ("e", "")])


def test_session_is_counted_once_across_batches_and_restarts(
    folder, events, stop_then_run
):
    events.send(make_event("03-02", platform="ios", session_id="s"))
    stop_then_run(customers.track_event_totals, events.stream, folder)
    events.send(make_event("01-01", "06-01", platform="android", session_id="s"))
    totals_df = customers.track_event_totals(events.stream, folder)
    assert_same_rows(totals_df, [("u", "android", 2, 1, parse_time("03-02"))])


def test_future_timestamp_does_not_drop_other_events(folder, events):
    events.send(
        make_event("03-01 10:05", action="click"),
        make_event("12-01", "03-02"),
        make_event("03-08 10:10"),
    )
    hourly.track_hourly_activity(events.stream, folder)
    events.send(
        make_event("03-01 10:10", "03-08 10:10"),
        make_event("03-01 10:09:59", "03-08 10:10"),
    )
    hourly_df, rejected_df = hourly.track_hourly_activity(events.stream, folder)
    assert_same_rows(
        hourly_df,
        [
            (parse_time("03-01 10"), None, 2, 1, 1),
            (parse_time("03-08 10"), None, 1, 0, 1),
        ],
    )
    assert_same_rows(
        rejected_df.select("refusal"), [("ahead_of_landing",), ("too_late",)]
    )


def test_late_event_merges_two_open_sessions(folder, events, stop_then_run):
    events.send(
        make_event("03-01 10:00"),
        make_event("03-01 11:00"),
        make_event("03-01 11:30:01"),
    )
    assert stop_then_run(sessions.track_sessions, events.stream, folder).count() == 3
    events.send(make_event("03-01 10:30", "03-05"), make_event("04-01"))
    sessions.track_sessions(events.stream, folder)
    events.send(make_event("04-01 00:30"))
    assert_same_rows(
        sessions.track_sessions(events.stream, folder),
        [
            ("u", parse_time("03-01 10:00"), parse_time("03-01 11:00"), 3),
            ("u", parse_time("03-01 11:30:01"), parse_time("03-01 11:30:01"), 1),
            ("u", parse_time("04-01"), parse_time("04-01 00:30"), 2),
        ],
    )
    assert Table(folder / "closed").read().count() == 2

    events.send(make_event("01-01"))
    for _ in range(2):
        with pytest.raises(OutOfOrderRowsError):
            sessions.track_sessions(events.stream, folder)


def test_dropped_rows_are_detected_beyond_recent_progress_history(spark, folder):
    events = FeedStream(folder, EVENTS, maxFilesPerTrigger=1)
    for day in ("03-01", "03-02", "01-01", "03-03", "03-04"):
        events.send(make_event(day))
    short_history_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    with settings(spark, short_history_conf), pytest.raises(OutOfOrderRowsError):
        sessions.track_sessions(events.stream, folder)


def test_supports_arrival_times_before_unix_epoch(folder, events):
    timestamp = datetime(1, 1, 1)
    events.send({"user_id": "u", "date": "01-01-0001 00:00:00", "landed_at": timestamp})
    assert_same_rows(
        sessions.track_sessions(events.stream, folder), [("u", timestamp, timestamp, 1)]
    )
    hourly_df, _ = hourly.track_hourly_activity(events.stream, folder)
    assert_same_rows(hourly_df, [(timestamp, None, 1, 0, 1)])


def test_order_is_counted_once_after_restart(folder, orders, stop_then_run):
    for _ in range(2):
        orders.send({"user_id": "u", "amount": 5.0})
        totals_df = stop_then_run(customers.track_order_totals, orders.stream, folder)
    assert_same_rows(totals_df, [("u", 2, 10, None, None)])


def test_streaming_score_counts_each_row_once_after_restart(
    folder, orders, events, stop_then_run
):
    users = FeedStream(folder, USERS)
    model = Scorecard(-1, (Term("order_count", 3, lower_bound=2.0),))
    job_args = users.stream, orders.stream, events.stream, folder, model
    users.send({"id": "u"})
    events.send(make_event("03-01"))
    orders.send({"user_id": "u"})
    stop_then_run(customers.track_churn_scores, *job_args)
    orders.send({"user_id": "u"})
    assert_same_rows(
        customers.track_churn_scores(*job_args).drop("updated_at"),
        [("u", 2, 1, 2, 1.0)],
    )


def test_streaming_score_handles_duplicates_and_skips_null_keys(folder, orders, events):
    two_sessions_term = Term("session_count", 3, lower_bound=2.0, upper_bound=3.0)
    users = FeedStream(folder, USERS)
    model = Scorecard(-1, (two_sessions_term,))
    user_ids = ["u", "", None]
    session_keys = [
        ("u", "s"),
        ("u", ""),
        ("u", None),
        ("", "s"),
        (None, "s"),
        (None, None),
    ]
    for _ in range(2):
        users.send(*({"id": user_id} for user_id in user_ids))
        orders.send(*({"user_id": user_id} for user_id in user_ids))
        events.send(
            *(
                make_event("03-01", user=user, session_id=session)
                for user, session in session_keys
            )
        )
        job_args = users.stream, orders.stream, events.stream, folder, model
        scores_df = customers.track_churn_scores(*job_args)
    assert_same_rows(
        scores_df.drop("updated_at"), [("u", 2, 6, 2, 1.0), ("", 2, 2, -1, 0.0)]
    )


def test_streaming_score_does_not_shuffle_sessions_with_null_user_id(
    spark, folder, orders, events
):
    job_args = FeedStream(folder, USERS).stream, orders.stream, events.stream, folder
    model = Scorecard(0, (Term("session_count", 1),))
    events.send(
        *(make_event("03-01", user=None, session_id=str(n)) for n in range(100))
    )
    with recorded_tasks(spark) as tasks:
        assert customers.track_churn_scores(*job_args, model).isEmpty()
    assert sum(task.rows_shuffled for task in tasks) == 0


def test_new_field_is_stored_once_after_restart(spark, folder, stop_then_run):
    input_path = (folder / "lines").path
    create_local_df(
        spark, [("f", 1, '{"gift": true}', parse_time("03-01"))], LINES_SCHEMA
    ).write.parquet(input_path)
    line_streams = {ORDERS: spark.readStream.schema(LINES_SCHEMA).parquet(input_path)}
    stored_df = stop_then_run(cleaning.keep_new_fields, line_streams, folder)
    assert_same_rows(stored_df, [("orders", "f", 1, "gift", "boolean", "true")])


def test_late_event_retracts_inactivity_alert(folder, events):
    def compute_alerts():
        return sessions.track_inactivity(
            events.stream, folder, until=parse_time("04-01").date()
        )

    events.send(
        make_event("03-01"), make_event("03-31"), make_event("03-02", user="gone")
    )
    open_alert = ("gone", parse_time("03-02"), parse_time("04-01"), None)
    assert_same_rows(
        compute_alerts(),
        [
            open_alert,
            ("u", parse_time("03-01"), parse_time("03-31"), parse_time("03-31")),
        ],
    )
    events.send(make_event("03-30", "03-31 01:00"))
    assert_same_rows(compute_alerts(), [open_alert])


def test_order_is_attributed_to_late_arriving_click(
    folder, events, orders, stop_then_run
):
    streams = orders.stream, events.stream
    order = {"id": "o", "user_id": "u", "transaction_date": text("03-01 00:10")}
    orders.send(order, order)
    events.send(make_event("02-28 23:39:59", action="click", event_id="too early"))
    attribution_df = attribution.credit_orders_to_clicks(*streams, folder)
    assert_same_rows(attribution_df.select("order_id", "click_id"), [("o", None)] * 2)
    events.send(make_event("02-28 23:40", "09-01", action="click", event_id="late"))
    attribution_df = stop_then_run(
        attribution.credit_orders_to_clicks, *streams, folder
    )
    assert_same_rows(attribution_df.select("order_id", "click_id"), [("o", "late")] * 2)


def test_order_is_buffered_until_customer_arrives_and_released_once(
    folder, orders, stop_then_run
):
    def collect_states(df):
        return df.select("status", "released_at", "country").collect()

    users = FeedStream(folder, USERS)
    job_and_args = release_orders, users.stream, orders.stream, folder
    orders.send({"id": "o", "user_id": "u"})
    assert collect_states(release_orders(*job_and_args[1:])) == [
        ("waiting", None, None)
    ]
    users.send({"id": "u", "country": "USA", "landed_at": parse_time("04-01")})
    assert collect_states(release_orders(*job_and_args[1:])) == [
        ("released", parse_time("04-01"), "USA")
    ]
    users.send(
        {"id": "u", "country": "SPAIN", "landed_at": parse_time("04-01")},
        {"id": "u", "country": "FR", "landed_at": parse_time("04-02")},
        {"id": "v", "landed_at": parse_time("04-02")},
    )
    assert collect_states(stop_then_run(*job_and_args)) == [
        ("released", parse_time("04-01"), "SPAIN")
    ]
    assert Table(folder / "released").read().count() == 1
