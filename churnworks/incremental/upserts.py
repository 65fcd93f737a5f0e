"""Upsert tables holding the latest record for each customer and order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.layers import silver
from churnworks.schemas import ORDERS
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable, Table


class UpsertTable:
    """Table that uses `merge_fn` to reduce any mix of existing and new rows to one row per key.

    Rows with a null key can't be merged and are stored in a separate table.
    """

    def __init__(
        self, folder: Folder, key: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._key = key
        self._merge = merge_fn
        self._current = KeyedTable(folder / "current", [key])
        self._keyless = Table(folder / "without_key")

    def apply(self, df: DataFrame, batch: BatchName) -> None:
        self._keyless.append(df.filter(F.col(self._key).isNull()), batch)
        keyed_df = df.filter(F.col(self._key).isNotNull())
        if self._current.exists():
            keyed_df = keyed_df.unionByName(self._current.read(only=keyed_df))
        self._current.upsert(self._merge(keyed_df), batch)

    def read(self) -> DataFrame:
        return self._current.read()

    def rows_without_key(self) -> DataFrame:
        return self._keyless.read()


class CurrentUsers(UpsertTable):
    """The latest raw record per user id by landing time. Older records never overwrite it."""

    def __init__(self, folder: Folder):
        super().__init__(folder, "id", silver.latest_user_records)


class CurrentOrders(UpsertTable):
    """One silver row per order id. Corrections overwrite it and duplicates are dropped."""

    def __init__(self, folder: Folder):
        super().__init__(folder, "order_id", _get_latest_orders)

    def apply(self, df: DataFrame, batch: BatchName) -> None:
        """Clean and upsert a batch of raw orders."""
        landing_cols = {
            name: F.col("landed_at") for name in ("first_landed_at", "last_landed_at")
        }
        super().apply(
            silver.clean(ORDERS, df.withColumns(landing_cols), keep=list(landing_cols)),
            batch,
        )


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "last_landed_at", "amount", "user_id", "item_count", "creation_date"
    )
    latest_df = orders.groupBy("order_id").agg(
        F.max(sort_key).alias("latest"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    return latest_df.select("order_id", "first_landed_at", "latest.*").select(
        orders.columns
    )
