"""Entry points that generate synthetic data sized to a dataset's customer base."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.schemas import USERS
from churnworks.sources.dataset import Dataset
from churnworks.sources.scratch import materialize
from churnworks.synthetic.shop import (
    ShopDataGenerator,
    existing_customers,
    observed_cohorts,
)


def synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled synthetic customers from sign-up cohorts the same size as the real ones.

    Labelling requires an order, so the roughly 30% of customers with no orders are excluded.
    """
    dataset = Dataset(spark, data_dir)
    cohorts = materialize(observed_cohorts(dataset.users))
    return ShopDataGenerator(dataset.as_of).feeds(cohorts)[USERS]


def synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one month of raw order records for the whole customer base."""
    dataset = Dataset(spark, data_dir)
    return ShopDataGenerator(dataset.as_of).orders(existing_customers(dataset.users))


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate raw site event records, four per order in `synthetic_orders`."""
    dataset = Dataset(spark, data_dir)
    return ShopDataGenerator(dataset.as_of).events(existing_customers(dataset.users))
