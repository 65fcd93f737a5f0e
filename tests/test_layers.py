"""Tests for cleaning, features, labels, snapshots and exports."""

import hashlib
import math
from collections import Counter
from datetime import date

import pytest

from churnworks.layers import export, gold, labels, silver
from churnworks.layers.derived import Layers
from churnworks.layers.queries import relabel_landed_users
from churnworks.layers.snapshots import SnapshotTable, build_feature_snapshots
from churnworks.operators.frames import create_local_df
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.records import parse_time, get_file_mtimes, raw, text


def test_cleans_each_user_column(spark):
    record = {
        "id": "u",
        "firstname": " jean-LUC  éloi",
        "lastname": "o'NEIL\tjr",
        "email": " A@shop.example",
        "creation_date": text("03-09 02:30"),
        "last_activity_date": "n/a",
        "gender": 0.9,
        "age_group": 1e10,
        "churn": True,
    }
    assert silver.clean(USERS, raw(spark, USERS, record)).first().asDict() == {
        "user_id": "u",
        "email": hashlib.sha1(b" A@shop.example").hexdigest(),
        "creation_date": parse_time("03-09 02:30"),
        "firstname": " Jean-luc  Éloi",
        "lastname": "O'neil\tjr",
        "gender": 0,
        "churn": 1,
        **dict.fromkeys(
            ["last_activity_date", "address", "canal", "country", "age_group"]
        ),
    }


def test_churn_features_match_hand_computed_values(spark):
    records = {
        USERS: [
            {
                "id": "u",
                "creation_date": text("06-30 23:59"),
                "last_activity_date": text("07-03"),
            },
            {"id": "only ordered"},
            {"id": None},
        ],
        ORDERS: [
            {
                "user_id": "u",
                "amount": 10.9,
                "item_count": 1.0,
                "transaction_date": text("05-01"),
            },
            {"user_id": "u", "amount": 5.9},
            {"user_id": "only ordered"},
            {"user_id": None},
        ],
        EVENTS: [
            {"user_id": "u", "platform": "undated", "session_id": "s"},
            {
                "user_id": "u",
                "platform": "android",
                "date": text("01-02"),
                "session_id": "s",
            },
            {"user_id": "u", "platform": "ios", "date": text("01-02"), "event_id": "e"},
            {
                "user_id": "u",
                "platform": "other",
                "date": text("06-21"),
                "session_id": "t",
            },
            {"user_id": None},
        ],
    }
    silver_dfs = [
        silver.clean(feed, raw(spark, feed, *records[feed])) for feed in FEEDS
    ]
    features_df = gold.compute_churn_features(*silver_dfs, date(2025, 7, 1)).drop(
        *silver_dfs[0].columns[1:]
    )
    assert_same_rows(
        features_df,
        [
            (
                "u",
                2,
                15,
                1,
                parse_time("05-01"),
                "ios",
                4,
                2,
                parse_time("06-21"),
                1,
                -2,
                10,
            )
        ],
    )
    days_since_last_event = (
        gold.compute_churn_features(*silver_dfs).first().days_last_event
    )
    assert days_since_last_event == pytest.approx(
        (date.today() - date(2025, 6, 21)).days, abs=1
    )


def test_labels_match_expected_churn_rates(spark):
    user_ids = [f"u{i}" for i in range(3_000)]
    users_df = raw(
        spark, USERS, *({"id": uid, "country": "USA"} for uid in user_ids[:2_000])
    )
    users_df = users_df.union(
        raw(spark, USERS, *({"id": uid, "churn": True} for uid in user_ids[2_000:]))
    )
    activity_dfs = [
        raw(spark, feed, *({"user_id": uid} for uid in user_ids))
        for feed in (ORDERS, EVENTS)
    ]
    labelled_rows = labels.label_users(users_df, *activity_dfs).collect()

    churn_counts = Counter(row.country for row in labelled_rows if row.churn)
    assert churn_counts["USA"] == pytest.approx(1_700, abs=1.5 * math.sqrt(2_000))
    assert churn_counts[None] == pytest.approx(250, abs=1.5 * math.sqrt(1_000))
    assert_same_rows(
        labels.label_users(users_df.repartition(5), *activity_dfs), labelled_rows
    )


def test_relabelling_returns_active_users_with_only_label_changed(spark, awkward_dir):
    relabelled_df = relabel_landed_users(spark, awkward_dir)
    active_users_sql = """
        SELECT * EXCLUDE (churn, landed_at) FROM raw_users
        WHERE id IN (SELECT user_id FROM raw_orders) AND id IN (SELECT user_id FROM raw_events)"""
    assert_matches_sql(relabelled_df.drop("churn"), active_users_sql, awkward_dir)
    assert relabelled_df.filter("churn IS NULL").isEmpty()


def test_snapshots_respect_event_and_landing_time_cutoffs(spark):
    time_pairs = [("01-31", "02-01"), ("01-31", "02-01 00:00:01")]
    time_pairs += [("02-01", "02-01"), ("03-31", "04-01")]

    def make_silver_df(feed):
        (time_column,) = feed.time_columns
        records = [
            {
                "user_id": "u",
                time_column: text(event_time),
                "landed_at": parse_time(landed_at),
            }
            for event_time, landed_at in time_pairs
        ]
        return silver.clean(feed, raw(spark, feed, *records), keep=["landed_at"])

    users_df = silver.clean(USERS, raw(spark, USERS, {"id": "u"}))
    cutoffs = [parse_time("02-01"), parse_time("03-01")]
    snapshots_df = build_feature_snapshots(
        users_df,
        make_silver_df(ORDERS),
        make_silver_df(EVENTS),
        [cutoff.date() for cutoff in cutoffs],
    )
    assert_same_rows(
        snapshots_df.select(
            "snapshot_date", "order_count", "event_count", "ordered_next_30_days"
        ),
        [(date(2025, 2, 1), 1, 1, True), (date(2025, 3, 1), 3, 3, False)],
    )
    assert_same_rows(
        snapshots_df.select("session_count", "total_amount"), [(0, None)] * 2
    )


def test_snapshot_replace_preserves_other_dates(spark, folder):
    def make_snapshot_df(*rows):
        return create_local_df(spark, rows, "snapshot_date date, user_id string")

    days = [date(2025, month, 1) for month in (2, 3, 4)]
    SnapshotTable(folder).replace(
        make_snapshot_df(*((day, "old") for day in days)), days
    )
    SnapshotTable(folder).replace(make_snapshot_df((days[1], "new")), days[1:])
    assert_same_rows(SnapshotTable(folder).read(), [(days[0], "old"), (days[1], "new")])


def test_export_overwrites_previous_output_and_excludes_pii(spark, folder, small_dir):
    features_df = Layers(spark, small_dir).features.orderBy("user_id").limit(5).cache()
    # These salts are dummy test values.
    export.export_features(features_df, folder, "first-salt")
    exported_df = export.export_features(features_df, folder, "second-salt")

    hashed_keys = [
        hashlib.sha256(f"second-salt{row.user_id}".encode())
        for row in features_df.collect()
    ]
    assert_same_rows(
        exported_df.select("user_key"), [(key.hexdigest(),) for key in hashed_keys]
    )
    exported_bytes = b"".join(path.read_bytes() for path in get_file_mtimes(folder))
    pii_values = [
        value
        for row in features_df.select("user_id", "email").collect()
        for value in row
    ]
    assert not any(
        value.encode() in exported_bytes
        for value in ["-salt", "name", *filter(None, pii_values)]
    )
    with pytest.raises(ValueError):
        export.pseudonymize(features_df, "")
