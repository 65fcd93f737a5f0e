"""The silver and gold layers of a dataset as lazily evaluated DataFrames."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from churnworks.layers import gold, silver, snapshots
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from churnworks.sources.dataset import Dataset

SNAPSHOT_COUNT = 5


class Layers(Dataset):
    """Layers that are not materialized, so a report reads only the raw columns it needs."""

    @property
    def silver_users(self) -> DataFrame:
        return silver.clean(USERS, self.users)

    @property
    def silver_orders(self) -> DataFrame:
        return silver.clean(ORDERS, self.orders)

    @property
    def silver_events(self) -> DataFrame:
        return silver.clean(EVENTS, self.events)

    @property
    def silver_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.silver_users, self.silver_orders, self.silver_events

    @property
    def current_users(self) -> DataFrame:
        return silver.current_users(self.users)

    @property
    def features(self) -> DataFrame:
        """The feature table, with one row per record of each active customer."""
        return gold.compute_churn_features(*self.silver_tables, self.as_of)

    @property
    def current_features(self) -> DataFrame:
        """One feature row per active customer, based on their latest record."""
        return gold.current_features(
            self.current_users, self.silver_orders, self.silver_events, self.as_of
        )

    @property
    def snapshot_days(self) -> list[date]:
        """The most recent month start dates with a complete outcome window, oldest first."""
        dates = [(self.as_of - timedelta(days=snapshots.OUTCOME_DAYS)).replace(day=1)]
        while len(dates) < SNAPSHOT_COUNT:
            dates.insert(0, (dates[0] - timedelta(days=1)).replace(day=1))
        return dates

    def snapshots(self, *dates: date) -> DataFrame:
        orders = silver.clean(ORDERS, self.orders, keep=["landed_at"])
        return snapshots.build_feature_snapshots(
            self.current_users, orders, self.events, dates
        )

    def by_name(self, name: str) -> DataFrame:
        """Look up a silver table or the feature table by its warehouse table name."""
        if name == gold.FEATURE_TABLE:
            return self.features
        feed = {silver.table_name(feed): feed for feed in FEEDS}[name]
        return silver.clean(feed, self.raw(feed))
