"""Tests that incremental results are unaffected by batch splits, order, replay or interruption."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from churnworks.incremental.daily_activity import DailyActivity
from churnworks.incremental.features import IncrementalFeatures
from churnworks.incremental.history import UserHistory
from churnworks.incremental.upserts import CurrentOrders, CurrentUsers
from churnworks.layers import silver
from churnworks.plain_sql import load_sql
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from churnworks.sources.dataset import Dataset
from churnworks.sources.tables import KeyedTable, Table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.records import SimulatedInterrupt, parse_time, raw, text


def stop(*_):
    raise SimulatedInterrupt


@pytest.mark.parametrize(
    ("table_type", "feed", "statement"),
    [
        (CurrentUsers, USERS, "users_upsert_latest"),
        (CurrentOrders, ORDERS, "orders_upsert_corrections"),
        (UserHistory, USERS, "user_change_history"),
    ],
)
def test_handles_out_of_order_and_replayed_batches(
    spark, folder, awkward_dir, monkeypatch, table_type, feed, statement
):
    raw_df = Dataset(spark, awkward_dir).raw(feed)
    bucket = F.pmod(F.xxhash64(*raw_df.columns), F.lit(2))
    table_type(folder).apply(raw_df.filter(bucket == 0), "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(KeyedTable, "upsert", stop)
        table_type(folder).apply(raw_df.filter(bucket == 1), "second")
    for batch_id, bucket_id in [("second", 1), ("second", 1), ("first, sent again", 0)]:
        table_type(folder).apply(raw_df.filter(bucket == bucket_id), batch_id)
    assert_matches_sql(table_type(folder).read(), load_sql(statement), awkward_dir)


def test_interrupted_batch_can_be_retried_after_later_batch(spark, folder, monkeypatch):
    def make_user_df(country, landed_at):
        return raw(
            spark,
            USERS,
            {"id": "u", "country": country, "landed_at": parse_time(landed_at)},
        )

    history = UserHistory(folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(KeyedTable, "upsert", stop)
        history.apply(make_user_df("FR", "01-01"), 1)
    history.apply(make_user_df("USA", "02-01"), 2)
    history.apply(make_user_df("FR", "01-01"), 1)
    assert_same_rows(
        history.read().select("version_no", "country"), [(1, "FR"), (2, "USA")]
    )


def test_null_key_records_are_quarantined_once(spark, folder):
    users = CurrentUsers(folder)
    for _ in range(2):
        users.apply(raw(spark, USERS, {"country": "FR"}, {"id": "u"}), 1)
    assert_same_rows(users.rows_without_key().select("id", "country"), [(None, "FR")])


def test_late_event_rewrites_only_affected_day(spark, folder):
    def make_events_df(*visits):
        return raw(
            spark,
            EVENTS,
            *({"user_id": user, "date": text(day)} for user, day in visits)
        )

    daily_activity = DailyActivity(folder)
    daily_activity.apply(make_events_df(("u", "03-01"), ("u", "03-02")), 1)
    daily_activity.apply(make_events_df(("u", "03-01"), ("v", "03-01")), 2)
    updated_row = (date(2025, 3, 1), 3, 2, 0, 2)
    assert_same_rows(Table(folder / "days").read_batch(2), [updated_row])
    assert_same_rows(
        daily_activity.read(), [updated_row, (date(2025, 3, 2), 1, 1, 0, 1)]
    )


def test_refresh_rewrites_only_customers_with_new_rows(spark, folder):
    def apply_batch(batch_id, *feed_records):
        silver_dfs = [
            silver.clean(feed, raw(spark, feed, *rows))
            for feed, rows in zip(FEEDS, feed_records)
        ]
        IncrementalFeatures(folder).apply(*silver_dfs, batch_id)

    events = [
        {"user_id": user, "date": text("03-02"), "platform": "ios"} for user in "abc"
    ]
    apply_batch(
        1, [{"id": "a"}, {"id": "b"}], [{"user_id": user} for user in "abc"], events
    )
    apply_batch(
        2,
        [{"id": "c"}],
        [],
        [{"user_id": "b", "date": text("03-01"), "platform": "android"}],
    )
    assert_same_rows(
        IncrementalFeatures(folder)
        .read()
        .select("user_id", "platform", "refreshed_in"),
        [("a", "ios", 1), ("b", "android", 2), ("c", "ios", 2)],
    )
    assert_same_rows(
        Table(folder / "features").read_batch(2).select("user_id"), ["b", "c"]
    )
