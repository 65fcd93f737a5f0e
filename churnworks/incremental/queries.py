"""Jobs that backfill the incremental tables from a dataset folder in three batches."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from churnworks.incremental.daily_activity import DailyActivity
from churnworks.incremental.features import IncrementalFeatures
from churnworks.incremental.history import UserHistory
from churnworks.incremental.upserts import CurrentOrders, CurrentUsers
from churnworks.layers import silver
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS, Feed
from churnworks.sources.dataset import Dataset
from churnworks.sources.replay import landing_periods
from churnworks.sources.scratch import scratch_folder


def users_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successive deliveries and return the latest record for each customer."""
    return _backfill(CurrentUsers, Dataset(spark, data_dir), USERS)


def orders_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated orders with corrections applied."""
    return _backfill(CurrentOrders, Dataset(spark, data_dir), ORDERS)


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's address, channel, country and label."""
    return _backfill(UserHistory, Dataset(spark, data_dir), USERS)


def late_events_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event, customer and session counts with the batch that last refreshed them."""
    return _backfill(DailyActivity, Dataset(spark, data_dir), EVENTS)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features incrementally, recording the batch that last refreshed each customer."""
    data = Dataset(spark, data_dir)
    table = IncrementalFeatures(scratch_folder(spark, "incremental"))
    for batch, in_batch in _iter_batch_filters(data.as_of):
        table.apply(
            *(silver.clean(feed, data.raw(feed).filter(in_batch)) for feed in FEEDS),
            batch
        )
    return table.read(data.as_of)


def _iter_batch_filters(as_of: date) -> Iterator[tuple[int, Column]]:
    """Enumerate filters for (1) history, (2) the latest month except its last day, (3) the rest."""
    last_day = as_of - timedelta(days=1)
    return enumerate(landing_periods(last_day.replace(day=1), last_day), 1)


def _backfill(table_type: type, data: Dataset, feed: Feed) -> DataFrame:
    table = table_type(scratch_folder(data.spark, "incremental"))
    for batch, in_batch in _iter_batch_filters(data.as_of):
        table.apply(data.raw(feed).filter(in_batch), batch)
    return table.read()
