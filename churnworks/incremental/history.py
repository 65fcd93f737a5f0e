"""SCD Type 2 history of each customer's address, channel, country and churn label."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.operators.joins import with_keys_of
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import COMPACT_EVERY, KeyedTable, Table

TRACKED_COLUMNS = ("address", "canal", "country", "churn")


class UserHistory:
    """Numbered versions of the tracked columns, each valid from `landed_at` until the next change.

    The customer state observed in every delivery is also stored, even when unchanged, because an
    out-of-order batch can turn an unchanged observation into the start of a version.
    """

    def __init__(self, folder: Folder):
        self._sightings = Table(folder / "sightings")
        self._versions = KeyedTable(folder / "versions", ["user_id"])

    def apply(self, df: DataFrame, batch: BatchName) -> None:
        """Apply a batch of raw user records and rebuild versions for the affected customers."""
        if self._versions.has(batch):
            return
        observations = df.filter(F.col("id").isNotNull()).select(
            F.col("id").alias("user_id"),
            "landed_at",
            F.struct(*TRACKED_COLUMNS).alias("state"),
        )
        self._sightings.append(_deduplicate_per_delivery(observations), batch)
        filter_to_batch_users = partial(
            with_keys_of, other=self._sightings.read_batch(batch), keys=["user_id"]
        )
        affected_df = self._sightings.read_with_related(batch, filter_to_batch_users)
        self._versions.upsert(_versions(_deduplicate_per_delivery(affected_df)), batch)
        self._sightings.compact(least_commits=COMPACT_EVERY)

    def read(self) -> DataFrame:
        return self._versions.read()


def _deduplicate_per_delivery(observations: DataFrame) -> DataFrame:
    return observations.groupBy("user_id", "landed_at").agg(
        F.max("state").alias("state")
    )


def _versions(observations: DataFrame) -> DataFrame:
    # The input is already deduplicated to one row per customer and delivery.
    user_window = Window.partitionBy("user_id").orderBy("landed_at")
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(user_window))
    changes = observations.withColumn("changed", has_changed).filter("changed")
    return changes.select(
        "user_id",
        F.row_number().over(user_window).alias("version_no"),
        "state.*",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(user_window).alias("valid_to"),
    )
