"""Incremental refresh of the feature table, limited to customers with new rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.layers import gold, totals
from churnworks.operators.frames import union_all
from churnworks.operators.joins import bloom_semi_join, skew_lookup_join
from churnworks.session import run_concurrently
from churnworks.sources.folders import Folder
from churnworks.sources.tables import COMPACT_EVERY, KeyedTable, Table

_SESSION_KEY = ["user_id", "session_id"]


class IncrementalFeatures:
    """Feature table equivalent to a full rebuild, plus the batch that last refreshed each row.

    Each batch is merged into one row of running totals per customer. Only sessions that are not
    already stored are counted. Recency changes daily for every customer, so it is computed at read
    time to avoid rewriting the table.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._users = Table(folder / "users")
        self._sessions = Table(folder / "sessions")
        self._additions = Table(folder / "additions")
        self._totals = KeyedTable(folder / "totals", ["user_id"])
        self._features = KeyedTable(folder / "features", ["user_id"])

    def apply(
        self, users: DataFrame, orders: DataFrame, events: DataFrame, batch: int
    ) -> None:
        """Apply a batch of silver rows and upsert features for the affected customers."""
        if self._features.has(batch):
            return
        append_tasks = [
            lambda: self._users.append(users.filter("user_id IS NOT NULL"), batch),
            lambda: self._sessions.append(self._new_sessions(events), batch),
        ]
        run_concurrently(self._spark, lambda task: task(), append_tasks)
        partials = [
            self._users.read_batch(batch).select("user_id"),
            totals.to_order_partials(orders),
            totals.to_event_partials(events),
            self._sessions.read_batch(batch).select(
                "user_id", F.lit(1).alias("session_count")
            ),
        ]
        self._additions.replace(
            _merge_partial_totals(union_all(partials).filter("user_id IS NOT NULL")),
            batch,
        )

        updates = self._additions.read_batch(batch)
        if self._totals.exists():
            updates = _merge_partial_totals(
                updates.unionByName(self._totals.read(only=updates))
            )
        is_resumed = self._totals.has(batch)
        self._totals.upsert(updates, batch)
        current_totals = self._totals.read_batch(batch)
        if is_resumed:
            # Later batches may have been applied since the interrupted run.
            current_totals = self._totals.read(only=current_totals)
        features = self._rows_of(current_totals).withColumn(
            "refreshed_in", F.lit(batch)
        )
        self._features.upsert(features, batch)
        for table in (self._users, self._sessions):
            table.compact(least_commits=COMPACT_EVERY)

    def read(self, as_of: date | None = None) -> DataFrame:
        features = gold.with_recency(self._features.read(), as_of)
        return features.select(*features.drop("refreshed_in").columns, "refreshed_in")

    def _new_sessions(self, events: DataFrame) -> DataFrame:
        sessions = events.select(_SESSION_KEY).dropna().distinct()
        if not self._sessions.exists():
            return sessions
        existing_sessions = bloom_semi_join(
            self._sessions.read(), sessions, _SESSION_KEY
        )
        return sessions.join(existing_sessions, _SESSION_KEY, "anti")

    def _rows_of(self, totals_df: DataFrame) -> DataFrame:
        active_totals = totals.with_platform(
            totals_df.filter("order_count > 0 AND event_count > 0")
        )
        active_totals = active_totals.select(
            "user_id", *totals.ORDER_TOTAL_COLUMNS, *totals.EVENT_TOTAL_COLUMNS
        )
        users = bloom_semi_join(self._users.read(), active_totals, ["user_id"])
        return skew_lookup_join(users, active_totals, ["user_id"])


def _merge_partial_totals(partials: DataFrame) -> DataFrame:
    session_count = F.zeroifnull(F.sum("session_count")).alias("session_count")
    agg_exprs = *totals.order_merge_exprs(), *totals.event_merge_exprs(), session_count
    return partials.groupBy("user_id").agg(*agg_exprs)
