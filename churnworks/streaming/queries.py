"""Entry points that run the streaming jobs by replaying a dataset in `landed_at` order.

A replay copies its input tables, so each job is passed only the columns it reads.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnworks.modeling.registry import CHAMPION, Registry
from churnworks.operators.frames import union_all
from churnworks.schemas import ORDERS, USERS
from churnworks.sources.dataset import Dataset
from churnworks.sources.folders import Folder
from churnworks.sources.replay import replay_as_streams
from churnworks.streaming import (
    attribution,
    cleaning,
    customers,
    dedup,
    hourly,
    sessions,
)
from churnworks.streaming.waiting_orders import release_orders

_USER_TIME_COLUMNS = ["user_id", "date", "landed_at"]


def bronze_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields that are not declared in their feed's schema."""

    def capture_new_fields(
        users: DataFrame, orders: DataFrame, folder: Folder
    ) -> DataFrame:
        return cleaning.keep_new_fields({USERS: users, ORDERS: orders}, folder)

    dataset = Dataset(spark, data_dir)
    return replay_as_streams(
        capture_new_fields, dataset.lines(USERS), dataset.lines(ORDERS)
    )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of cleaned and quarantined orders, with `problem` set on the latter."""
    orders = Dataset(spark, data_dir).orders
    return union_all(replay_as_streams(cleaning.clean_orders, orders)).drop("raw")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, regardless of how often or how late they are redelivered."""
    return replay_as_streams(
        dedup.store_distinct_events, Dataset(spark, data_dir).events
    )


def stream_user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's order count, totals and last order time."""
    return replay_as_streams(
        customers.track_order_totals, Dataset(spark, data_dir).orders
    )


def stream_user_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's first platform, event and session counts, and last event."""
    events = Dataset(spark, data_dir).events.drop("action", "url")
    return replay_as_streams(customers.track_event_totals, events)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, clicks and distinct users per hour and platform, accepting events up to a week late."""
    hourly_counts, _ = replay_as_streams(
        hourly.track_hourly_activity, Dataset(spark, data_dir).events
    )
    return hourly_counts


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, splitting on gaps longer than 30 minutes."""
    events = Dataset(spark, data_dir).events.select(_USER_TIME_COLUMNS)
    return replay_as_streams(sessions.track_sessions, events)


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a customer was inactive for 30 days, with their return time, if any."""
    dataset = Dataset(spark, data_dir)
    job = partial(sessions.track_inactivity, until=dataset.as_of)
    return replay_as_streams(job, dataset.events.select(_USER_TIME_COLUMNS))


def stream_click_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the customer's last click in the preceding 30 minutes."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events.select(*_USER_TIME_COLUMNS, "event_id", "action")
    return replay_as_streams(
        attribution.credit_orders_to_clicks, dataset.orders, events
    )


def stream_orders_awaiting_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order as either released with the customer's country or waiting for a user record."""
    dataset = Dataset(spark, data_dir)
    users = dataset.users.select("id", "country", "landed_at")
    return replay_as_streams(release_orders, users, dataset.orders)


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with the champion model from the user, order and event streams."""
    dataset = Dataset(spark, data_dir)
    champion = Registry.of(dataset).load(CHAMPION)
    job = partial(customers.track_churn_scores, model=champion, as_of=dataset.as_of)
    return replay_as_streams(
        job, dataset.users, dataset.orders, dataset.events.drop("action", "url")
    )
