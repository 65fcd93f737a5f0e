"""Layer jobs that run on a dataset folder and write their tables to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.layers import export, gold, labels, silver
from churnworks.layers.bronze import BronzeTable
from churnworks.layers.derived import Layers
from churnworks.layers.snapshots import SnapshotTable
from churnworks.schemas import EVENTS, ORDERS, USERS, Feed
from churnworks.sources.arrivals import read_arrivals
from churnworks.sources.dataset import Dataset
from churnworks.sources.landing import LandingZone
from churnworks.sources.line_archive import restore_files
from churnworks.sources.scratch import temporary_folder, scratch_folder
from churnworks.sources.warehouse import ScratchWarehouse


def bronze_users_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users into bronze, one row per well-formed line of the source JSON files."""
    return _ingest_archived_files(Dataset(spark, data_dir), USERS).read()


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders into bronze, one row per well-formed line of the source JSON files."""
    return _ingest_archived_files(Dataset(spark, data_dir), ORDERS).read()


def bronze_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events into bronze, one row per source CSV line that has seven fields."""
    return _ingest_archived_files(Dataset(spark, data_dir), EVENTS).read()


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver users with hashed emails, parsed timestamps, cleaned names and integer codes."""
    return _write_silver_table(Dataset(spark, data_dir), USERS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver orders with integer amounts and item counts, and parsed timestamps."""
    return _write_silver_table(Dataset(spark, data_dir), ORDERS)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver events with the seven event columns unchanged."""
    return _write_silver_table(Dataset(spark, data_dir), EVENTS)


def gold_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table of active customers with order totals, event totals and recency."""
    data = Layers(spark, data_dir)
    return gold.build_feature_table(
        ScratchWarehouse(spark), *data.silver_tables, data.as_of
    )


def features_for_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and event totals for all customers, including those with no orders or events."""
    return gold.compute_totals_for_all_users(*Layers(spark, data_dir).silver_tables)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly feature snapshots, each with the outcome over the following 30 days."""
    data = Layers(spark, data_dir)
    table = SnapshotTable(scratch_folder(spark, "snapshots"))
    table.replace(data.snapshots(*data.snapshot_days), data.snapshot_days)
    return table.read()


def pseudonymous_feature_export(
    spark: SparkSession, data_dir: str, salt: str = "export-1:"
) -> DataFrame:
    """Export pseudonymized features as JSON for external use. Pass a secret salt in production."""
    root = scratch_folder(spark, "export")
    return export.export_features(Layers(spark, data_dir).features, root, salt)


def churn_rule_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based churn percentage for each customer with orders and events."""
    data = Dataset(spark, data_dir)
    scored_users = labels.with_churn_percent(
        data.users, data.orders, data.events, data.as_of
    )
    return scored_users.selectExpr(
        "id AS user_id",
        "order_count",
        "item_total",
        "action_count",
        "platform",
        "churn_proba",
    )


def relabel_landed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed users after resampling their churn labels with the labelling rule."""
    data = Dataset(spark, data_dir)
    zone = LandingZone(scratch_folder(spark, "landing"))
    zone.land({USERS: data.users})
    labels.relabel_landed_users(zone, data.orders, data.events, data.as_of)
    return zone.read(USERS)


def _ingest_archived_files(data: Dataset, feed: Feed) -> BronzeTable:
    bronze = BronzeTable(ScratchWarehouse(data.spark), feed)
    with temporary_folder(data.spark, "landing") as folder:
        restore_files(data.lines(feed), feed, folder)
        bronze.ingest(read_arrivals(folder, feed))
    return bronze


def _write_silver_table(data: Dataset, feed: Feed) -> DataFrame:
    cleaned_df = silver.clean(feed, data.raw(feed))
    return ScratchWarehouse(data.spark).replace_table(
        silver.table_name(feed), cleaned_df
    )
