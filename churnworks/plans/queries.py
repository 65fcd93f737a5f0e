"""Entry points that run the scheduled pipelines on a dataset folder, from an empty scratch root."""

from pyspark.sql import DataFrame, SparkSession

from churnworks.layers.bronze import BronzeTable
from churnworks.layers.gold import FEATURE_TABLE
from churnworks.operators.frames import union_all
from churnworks.plans.workflow import Workflow
from churnworks.quality.monitors import profile_columns
from churnworks.schemas import FEEDS, Feed
from churnworks.session import run_concurrently
from churnworks.sources.dataset import Dataset
from churnworks.sources.line_archive import restore_files
from churnworks.sources.scratch import scratch_folder


def land_raw_files(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Land the three feeds as JSON and CSV files, then read them back and profile every column."""
    landing = _create_scratch_workflow(spark).landing
    landing.replace(Dataset(spark, data_dir).feeds, files)
    return union_all(profile_columns(feed, landing.read(feed)) for feed in FEEDS)


def build_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of source files through bronze and silver; return the feature table."""
    return _land_and_build(Dataset(spark, data_dir), _create_scratch_workflow(spark))


def rebuild_with_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze tables, ingest new files incrementally and return the feature table."""
    data = Dataset(spark, data_dir)
    workflow = _create_scratch_workflow(spark)

    def backfill_bronze(feed: Feed) -> None:
        BronzeTable(workflow.warehouse, feed).backfill(data.raw(feed), "archive")

    run_concurrently(spark, backfill_bronze, FEEDS)
    return _land_and_build(data, workflow)


def churn_workflow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, build, validate and train from scratch, then return the predictions table."""
    data = Dataset(spark, data_dir)
    return _create_scratch_workflow(spark).run(data.feeds, data.as_of).predictions


def _create_scratch_workflow(spark: SparkSession) -> Workflow:
    root = scratch_folder(spark, "workflow")
    return Workflow(root, namespace=root.name)


def _land_and_build(data: Dataset, workflow: Workflow) -> DataFrame:
    def land_feed(feed: Feed) -> None:
        restore_files(data.lines(feed), feed, workflow.landing.folder(feed))

    run_concurrently(data.spark, land_feed, FEEDS)
    workflow.build(data.as_of)
    return workflow.warehouse.table(FEATURE_TABLE)
