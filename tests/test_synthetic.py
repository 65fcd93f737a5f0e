"""Tests for the size, distributions and reproducibility of the synthetic shop data."""

from collections import Counter
from datetime import date

import pandas as pd
import pytest

from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from churnworks.sources.dataset import Dataset
from churnworks.synthetic import queries
from churnworks.synthetic.shop import (
    ShopDataGenerator,
    growing_cohorts,
    observed_cohorts,
)
from tests.comparison import assert_same_rows
from tests.records import parse_time, raw, text

AS_OF = date(2025, 3, 15)


@pytest.fixture(scope="module")
def cohorts(spark):
    return growing_cohorts(spark, AS_OF, scale=0.1)


@pytest.fixture(scope="module")
def feeds(cohorts):
    feed_dfs = ShopDataGenerator(AS_OF).feeds(cohorts)
    assert all(
        feed_dfs[feed].schema.simpleString() == feed.schema.simpleString()
        for feed in FEEDS
    )
    return {feed: df.toArrow().to_pandas() for feed, df in feed_dfs.items()}


def compute_proportions(values):
    return {value: count / len(values) for value, count in Counter(values).items()}


def parse_timestamps(timestamp_strings):
    return pd.to_datetime(timestamp_strings, format="%m-%d-%Y %H:%M:%S")


def test_default_cohorts_have_expected_total_size(spark):
    assert sum(row.size for row in growing_cohorts(spark, AS_OF).collect()) == 101_333


def test_feeds_have_referential_integrity_and_expected_row_counts(feeds):
    users, orders, events = (feeds[feed] for feed in FEEDS)
    assert sorted(users.id) == sorted(set(orders.user_id.dropna()))
    assert Counter(events.user_id) == Counter(list(orders.user_id) * 4)
    assert orders.id.dropna().is_unique and events.event_id.dropna().is_unique
    assert len(orders) == pytest.approx(1.756 * 10_133, rel=0.03)
    assert len(users) == pytest.approx(0.678 * 10_133, rel=0.03)


def test_values_match_expected_distributions(feeds):
    users, orders, events = (feeds[feed] for feed in FEEDS)
    expected = [
        (users.canal, {"WEBAPP": 0.55, "MOBILE": 0.11, "PHONE": 0.33, None: 0.01}),
        (users.country, dict.fromkeys(["FR", "USA", "SPAIN"], 1 / 3)),
        (users.gender, {0: 0.3, 1: 0.7}),
        (users.age_group, dict.fromkeys(range(11), 0.1) | {0: 0.05, 10: 0.05}),
        (users.churn, {True: 0.85, False: 0.15}),
        (orders.item_count, {1: 0.25, 2: 0.5, 3: 0.25}),
        (events.platform, {"ios": 0.55, "android": 0.11, "other": 0.33, None: 0.01}),
        (events.action, {"view": 0.55, "log": 0.11, "click": 0.33, None: 0.01}),
    ]
    for values, frequencies in expected:
        assert compute_proportions(values) == pytest.approx(frequencies, abs=0.02)
    assert set(orders.amount / orders.item_count) == set(range(10, 41))
    assert events.session_id.isna().mean() == pytest.approx(0.02, abs=0.005)


def test_timestamps_precede_as_of_date(feeds):
    for timestamp_strings in (feeds[ORDERS].transaction_date, feeds[EVENTS].date):
        assert (
            parse_timestamps(timestamp_strings)
            .between(parse_time("03-01"), parse_time("03-14 23:59:59"))
            .all()
        )
    signup_times = parse_timestamps(feeds[USERS].creation_date)
    assert signup_times.min().year in range(
        2012, 2016
    ) and signup_times.max() < parse_time("03-15")


def test_generation_is_deterministic_for_a_given_seed(cohorts, feeds):
    def generate_order_ids(seed):
        generator = ShopDataGenerator(AS_OF, seed)
        return {
            row.id
            for row in generator.orders(
                generator.customers(cohorts).repartition(3)
            ).collect()
        }

    assert generate_order_ids(0) == set(feeds[ORDERS].id)
    assert generate_order_ids(1) & set(feeds[ORDERS].id) == {None}


def test_observed_cohorts_are_calendar_months(spark):
    signup_times = [text("02-01"), text("02-28 23:59:59"), text("03-01"), "n/a"]
    records = [
        {"id": user_id, "creation_date": signup}
        for user_id, signup in zip("abcd", signup_times)
    ]
    extra_records = [
        {"id": user_id, "creation_date": text("03-01")} for user_id in ("a", "c", None)
    ]
    cohorts_df = observed_cohorts(raw(spark, USERS, *records, *extra_records))
    assert_same_rows(cohorts_df, [(date(2025, 2, 1), 28, 2), (date(2025, 3, 1), 31, 1)])


def test_synthetic_queries_are_based_on_real_customers(spark, medium_dir):
    real_ids = {
        row.id
        for row in Dataset(spark, medium_dir).users.select("id").dropna().collect()
    }
    order_user_ids = [
        row.user_id for row in queries.synthetic_orders(spark, medium_dir).collect()
    ]
    event_user_ids = [
        row.user_id for row in queries.synthetic_events(spark, medium_dir).collect()
    ]
    synthetic_ids = {
        row.id for row in queries.synthetic_users(spark, medium_dir).collect()
    }
    assert set(order_user_ids) <= real_ids and Counter(event_user_ids) == Counter(
        order_user_ids * 4
    )
    assert (
        len(synthetic_ids) == pytest.approx(0.7 * len(real_ids), rel=0.15)
        and not synthetic_ids & real_ids
    )
