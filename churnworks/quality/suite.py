"""Declarative data quality checks and the suite runner."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnworks.operators.frames import create_local_df
from churnworks.quality.rules import Rule, TableByName
from churnworks.session import run_concurrently
from churnworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A validation rule applied to one column of a table."""

    name: str
    table: str
    column: str
    rule: Rule
    store_failures: bool = False

    def failures(self, get_table: TableByName) -> DataFrame:
        return self.rule.failures(get_table(self.table), self.column, get_table)

    def quarantine(self, get_table: TableByName, warehouse: Warehouse) -> DataFrame:
        """Overwrite `quarantine_<name>` with the current failures, even if there are none."""
        return warehouse.replace_table(
            f"quarantine_{self.name}", self.failures(get_table)
        )


@dataclass(frozen=True)
class SuiteResult:
    """Failure count per check, or None if the check's table or column is missing."""

    failures: dict[str, int | None]

    @property
    def passed(self) -> bool:
        return all(count == 0 for count in self.failures.values())

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [(name, count, count == 0) for name, count in self.failures.items()]
        return create_local_df(
            spark, rows, "test_name string, failures bigint, passed boolean"
        )


def run_checks(
    checks: Sequence[Check], warehouse: Warehouse, get_table: TableByName | None = None
) -> SuiteResult:
    """Run all checks, even if some fail. Tables are read from the warehouse by default."""
    get_table = get_table or warehouse.table

    def count_failures(check: Check) -> int | None:
        try:
            if check.store_failures:
                return check.quarantine(get_table, warehouse).count()
            return check.rule.failure_count(
                get_table(check.table), check.column, get_table
            )
        except (AnalysisException, FileNotFoundError) as error:
            log.error("check %s could not run: %s", check.name, error)
            return None

    failure_counts = run_concurrently(warehouse.spark, count_failures, checks)
    return SuiteResult(
        {check.name: count for check, count in zip(checks, failure_counts)}
    )
