"""Build the bronze, silver and gold feature tables from landed files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from churnworks.layers import gold, silver
from churnworks.layers.bronze import BronzeTable
from churnworks.schemas import FEEDS, Feed
from churnworks.session import run_concurrently
from churnworks.sources.arrivals import read_arrivals
from churnworks.sources.folders import Folder
from churnworks.sources.landing import LandingZone
from churnworks.sources.warehouse import Materialization, Warehouse

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """At least one table could not be built."""


@dataclass
class BuildReport:
    """Build status of each table. Failed and skipped tables retain their existing rows."""

    built: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def attempt(
        self, table: str, dependencies: Sequence[str], build_fn: Callable[[], object]
    ) -> None:
        """Build a table, skipping it if any dependency wasn't built, and record its status."""
        if not set(dependencies) <= set(self.built):
            self.skipped.append(table)
            return
        try:
            build_fn()
        except Exception as error:
            log.error("building %s failed: %s", table, error)
            self.failed[table] = error
        else:
            self.built.append(table)

    def raise_if_failed(self) -> None:
        if self.failed:
            message = f"failed: {sorted(self.failed)}; skipped: {sorted(self.skipped)}"
            raise BuildError(message) from next(iter(self.failed.values()))


def build_tables(
    landing_root: Folder,
    warehouse: Warehouse,
    as_of: date | None = None,
    full_refresh: bool = False,
    silver_as: Materialization = "table",
) -> BuildReport:
    """Append new files to the three bronze tables, then overwrite the silver and gold tables.

    Feeds are built concurrently, and a failure in one doesn't block the others. See
    `BronzeTable.ingest` for `full_refresh`.
    """
    report = BuildReport()
    landing = LandingZone(landing_root)

    def build_feed(feed: Feed) -> None:
        bronze = BronzeTable(warehouse, feed)
        silver_name = silver.table_name(feed)
        silver_sql = silver.clean_sql(feed, warehouse.qualified(bronze.name))

        def ingest() -> None:
            source = landing.folder(feed)
            bronze.ingest(read_arrivals(source, feed), full_refresh, source)

        report.attempt(bronze.name, [], ingest)
        report.attempt(
            silver_name,
            [bronze.name],
            lambda: warehouse.publish(silver_name, silver_sql, silver_as),
        )

    run_concurrently(warehouse.spark, build_feed, FEEDS)
    silver_tables = [silver.table_name(feed) for feed in FEEDS]
    report.attempt(
        gold.FEATURE_TABLE,
        silver_tables,
        lambda: gold.build_feature_table(
            warehouse, *map(warehouse.table, silver_tables), as_of
        ),
    )
    return report
