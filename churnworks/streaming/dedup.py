"""Streaming deduplication."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.schemas import EVENTS
from churnworks.sources.folders import Folder
from churnworks.sources.tables import Table
from churnworks.streaming.runner import write_stream_to_table


def store_distinct_events(events: DataFrame, folder: Folder) -> DataFrame:
    """Append new events to a table, dropping duplicates however late they arrive.

    The state store holds a 32-byte digest per event instead of the full row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*EVENTS.columns)), 256))
    locally_deduped = drop_local_duplicates(events.select(EVENTS.columns))
    new_events = (
        locally_deduped.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    table = Table(folder / "events")
    write_stream_to_table(new_events, folder, table)
    return table.read()


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    A streaming `dropDuplicates` shuffles all copies of a row to one task. Running this first limits
    the skew, because a heavily duplicated row is shuffled only once per Arrow batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
