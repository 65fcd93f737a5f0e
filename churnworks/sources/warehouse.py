"""A namespace of named tables and views."""

import threading
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from churnworks.functions.sql_text import sql_name, sql_string
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import scratch_folder
from churnworks.sources.tables import Table

type Materialization = Literal["table", "view"]

_catalog_lock = threading.Lock()


class Warehouse:
    """Tables stored under `root` and registered in the catalog as `<namespace>.<name>`.

    Each table is registered as a view over its committed files. The view is replaced atomically,
    even when the schema changes, so readers see either the old table or the new one.
    """

    def __init__(self, root: Folder, namespace: str):
        self.spark = root.spark
        self.root = root
        self.namespace = ".".join(sql_name(part) for part in namespace.split("."))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {sql_string(root.path)}"
        )

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{sql_name(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name, first registering it in the session's catalog if it is missing."""
        with _catalog_lock:
            if not self._knows(name):
                self._enter(name, Table(self.root / name))
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it. A failure leaves the old rows in place."""
        table = Table(self.root / name)
        table.replace(df)
        self._enter(name, table)
        return table.read()

    def define_view(self, name: str, query: str) -> None:
        # CREATE OR REPLACE is not atomic: it drops the old view before creating the new one.
        command = "ALTER" if self._knows(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def publish(
        self, name: str, query: str, materialized: Materialization = "table"
    ) -> None:
        """Publish a query as a table of its current results, or as a view that stores no data."""
        if materialized == "table":
            self.replace_table(name, self.spark.sql(query))
        elif materialized == "view":
            self.define_view(name, query)
        else:
            raise ValueError(
                f"materialized must be 'table' or 'view', not {materialized!r}"
            )

    def _knows(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _enter(self, name: str, table: Table) -> None:
        self.define_view(name, f"SELECT * FROM {table.sql_source()}")


class ScratchWarehouse(Warehouse):
    """A new, empty warehouse in scratch storage that uses session-scoped temporary views."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = scratch_folder(spark, "warehouse")
        self.namespace = self.root.name

    def qualified(self, name: str) -> str:
        return sql_name(f"{self.namespace}_{name}")

    def define_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self.qualified(name)} AS {query}"
        )

    def _enter(self, name: str, table: Table) -> None:
        table.read().createOrReplaceTempView(self.qualified(name))
