"""Entry points that run the data quality jobs on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.layers.derived import Layers
from churnworks.operators.frames import union_all
from churnworks.quality import casts, checks, files, monitors
from churnworks.quality.suite import run_checks
from churnworks.schemas import FEEDS, ORDERS, USERS
from churnworks.sources.dataset import Dataset
from churnworks.sources.warehouse import ScratchWarehouse


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six core checks on the silver users and orders tables and return the report."""
    get_table = Layers(spark, data_dir).by_name
    return run_checks(checks.CORE_CHECKS, ScratchWarehouse(spark), get_table).report(
        spark
    )


def quality_suite_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and report all checks, including those on events, categorical columns and features."""
    get_table = Layers(spark, data_dir).by_name
    return run_checks(checks.ALL_CHECKS, ScratchWarehouse(spark), get_table).report(
        spark
    )


def negative_total_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of customers with a negative order total."""
    get_table = Layers(spark, data_dir).by_name
    return checks.TOTAL_NOT_NEGATIVE.quarantine(get_table, ScratchWarehouse(spark))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate user, order and event IDs."""
    get_table = Layers(spark, data_dir).by_name
    uniqueness_checks = [
        checks.USER_ID_UNIQUE,
        checks.ORDER_ID_UNIQUE,
        checks.EVENT_ID_UNIQUE,
    ]
    return union_all(
        check.failures(get_table).select(
            F.lit(feed.name).alias("feed"),
            F.col("value").alias("key_value"),
            "row_count",
        )
        for feed, check in zip(FEEDS, uniqueness_checks)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver user rows with a null user ID."""
    return checks.USER_ID_NOT_NULL.failures(Layers(spark, data_dir).by_name)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid values in the label and categorical columns, with their row counts."""
    get_table = Layers(spark, data_dir).by_name
    return union_all(
        checks.find_invalid_codes(get_table(f"silver_{feed}"), feed)
        for feed in ("users", "events")
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned orders and events, whose user ID has no matching user record."""
    get_table = Layers(spark, data_dir).by_name
    orphan_orders_df = checks.ORDER_USER_EXISTS.failures(get_table)
    orphan_events_df = checks.EVENT_USER_EXISTS.failures(get_table)
    return orphan_orders_df.selectExpr(
        "'orders' AS feed", "order_id AS record_id", "user_id"
    ).unionByName(
        orphan_events_df.selectExpr(
            "'events' AS feed", "event_id AS record_id", "user_id"
        )
    )


def silver_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw timestamps and numbers that are cast to null during cleaning."""
    feed_dfs = Dataset(spark, data_dir).feeds
    return casts.quarantine_cast_failures(ScratchWarehouse(spark), feed_dfs).drop(
        "raw_record"
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected and skipped lines per landed file, and identify duplicate files."""
    data = Dataset(spark, data_dir)
    return files.audit_files({feed: data.lines(feed) for feed in FEEDS})


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in the JSON feeds, with inferred types and first arrival times."""
    data = Dataset(spark, data_dir)
    return union_all(
        files.infer_json_schema(data.lines(feed), feed) for feed in (USERS, ORDERS)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's rows and order amounts with the feature table, by exclusion reason."""
    return monitors.reconcile_layers(*Layers(spark, data_dir).silver_tables)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and arrival lag for orders and events by landing date."""
    data = Dataset(spark, data_dir)
    return monitors.delivery_lateness(data.orders, data.events)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs, session IDs and URLs that appear in at least 0.5% of all events."""
    return monitors.find_heavy_hitters(
        Dataset(spark, data_dir).events, ["user_id", "session_id", "url"]
    )
