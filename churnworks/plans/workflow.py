"""End-to-end workflow: land, build, validate, load or train a model, and publish predictions."""

import logging
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from churnworks.layers.bronze import BronzeTable
from churnworks.layers.gold import FEATURE_TABLE
from churnworks.modeling import lifecycle
from churnworks.modeling.registry import StoredRegistry
from churnworks.modeling.scoring import publish_predictions
from churnworks.plans.build import build_tables
from churnworks.quality.checks import CORE_CHECKS
from churnworks.quality.suite import SuiteResult, run_checks
from churnworks.schemas import FEEDS, Feed
from churnworks.session import run_concurrently
from churnworks.sources.commits import CommitLog
from churnworks.sources.dataset import Dataset, lines_table, raw_table
from churnworks.sources.folders import Folder
from churnworks.sources.landing import LandingZone
from churnworks.sources.line_archive import archive_lines
from churnworks.sources.tables import TARGET_FILE_BYTES
from churnworks.sources.warehouse import Materialization, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowResult:
    landed: bool
    checks: SuiteResult
    trained: bool
    predictions: DataFrame


class Workflow:
    """Manages the landing zone, tables and models under one storage root.

    Every task can run independently and be retried after an interruption without duplicating rows
    or model versions.
    """

    def __init__(self, root: Folder, namespace: str):
        self.warehouse = Warehouse(root / "tables", namespace)
        self.landing = LandingZone(root / "landing")
        self.registry = StoredRegistry(root / "models")
        self._ingested_landings = CommitLog(root / "_ingested_landings")

    def run(
        self,
        feed_dfs: Mapping[Feed, DataFrame],
        as_of: date | None = None,
        reset: bool = False,
    ) -> WorkflowResult:
        """Run all tasks. `feed_dfs` are landed unless files already exist and `reset` is False.

        Failed data quality checks are reported but don't block the predictions.
        """
        landed = self.landing.land(feed_dfs, reset)
        self.build(as_of)
        suite_result = run_checks(CORE_CHECKS, self.warehouse)
        if not suite_result.passed:
            log.warning("data tests found failures: %s", suite_result.failures)
        predictions_df, trained = self.score()
        return WorkflowResult(landed, suite_result, trained, predictions_df)

    def build(
        self,
        as_of: date | None = None,
        full_refresh: bool = False,
        silver_as: Materialization = "table",
    ) -> None:
        """Build all tables, fully refreshing if the landing zone was replaced since the last build.

        Replaced folders contain old records under new file names, which would be ingested twice.
        """
        landing_no = self.landing.landing_no
        landing_replaced = (
            landing_no is not None
            and self._ingested_landings.number_of(landing_no) is None
        )
        needs_refresh = full_refresh or landing_replaced
        with (
            self._ingested_landings.commit(landing_no)
            if landing_replaced
            else nullcontext()
        ):
            report = build_tables(
                self.landing.root, self.warehouse, as_of, needs_refresh, silver_as
            )
            report.raise_if_failed()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the small files that frequent builds create in the bronze tables."""
        tables = [BronzeTable(self.warehouse, feed) for feed in FEEDS]
        run_concurrently(
            self.warehouse.spark, lambda table: table.compact(file_bytes), tables
        )

    def score(self) -> tuple[DataFrame, bool]:
        """Publish the Champion's predictions; return them and whether the model needed training."""
        features_df = self.warehouse.table(FEATURE_TABLE)
        champion, trained = lifecycle.load_or_train_champion(self.registry, features_df)
        return publish_predictions(self.warehouse, champion), trained

    def retrain(self, run_name: str) -> tuple[int, bool]:
        """Register one Challenger per `run_name`; return its version and whether it is promoted."""
        features_df = self.warehouse.table(FEATURE_TABLE)
        return lifecycle.train_and_evaluate_challenger(
            self.registry, features_df, run_name
        )

    def archive(self, data: Dataset) -> None:
        """Write the bronze records, the landed lines and the registry to a new dataset folder."""

        def archive_feed(feed: Feed) -> None:
            data.add_table(raw_table(feed), BronzeTable(self.warehouse, feed).raw())
            data.add_table(lines_table(feed), archive_lines(self.landing.folder(feed)))

        run_concurrently(data.spark, archive_feed, FEEDS)
        self.registry.read().add_to(data)
