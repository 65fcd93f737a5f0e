"""Helpers for running streaming queries with the `availableNow` trigger."""

import threading
from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.query import StreamingQuery

from churnworks.operators.frames import cached, create_local_df
from churnworks.session import default_settings
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable, Table

# Defaults for streaming queries. Values set on the SparkSession take precedence.
STREAM_SETTINGS = {
    # State grows with the number of customers, so keep it on disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge events into sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # No result waits on the watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_DATA_LOSS_MARKER = "_rows_out_of_order"
_start_lock = threading.Lock()


class OutOfOrderRowsError(RuntimeError):
    """Raised when the watermark dropped rows because a stream was not ordered by `landed_at`."""


def run_available_now(
    stream: DataFrame,
    folder: Folder,
    write_batch: Callable[[DataFrame, BatchName], None],
    output_mode: str = "append",
    cache: bool = False,
) -> None:
    """Call `write_batch` on each micro-batch of the available data, then stop.

    The checkpoint is stored in `folder`. After a restart, `write_batch` may receive the last batch
    again. If no data has ever arrived, it receives an empty batch so that its tables are created.
    Set `cache` if it reads a batch more than once. Once the watermark has dropped rows, this run and
    all later runs in `folder` fail, so that partial results are never mistaken for complete ones.
    """
    query: StreamingQuery | None = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark retains progress only for recent batches, so check on each batch, not just at the end.
        if query is not None and (last_progress := query.lastProgress) is not None:
            _record_data_loss(folder, [last_progress])
        with cached(batch_df) if cache else nullcontext():
            write_batch(batch_df, batch_id)

    _raise_on_data_loss(folder)
    # A query copies the session config on start, so the defaults are only needed until then.
    with _start_lock, default_settings(stream.sparkSession, STREAM_SETTINGS):
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_folder(folder).path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        _record_data_loss(folder, query.recentProgress)

    _raise_on_data_loss(folder)
    if not has_committed_batch(folder):
        write_batch(create_local_df(folder.spark, [], stream.schema), "empty")


def write_stream_to_table(
    stream: DataFrame, folder: Folder, table: Table | KeyedTable
) -> None:
    """Append a stream's new rows to a table, or upsert its changed rows if the table is keyed."""
    is_keyed = isinstance(table, KeyedTable)
    write = table.upsert if is_keyed else table.append

    def write_batch(batch_df: DataFrame, batch_id: BatchName) -> None:
        if table.has(batch_id):
            # The batch is already written, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_id)

    run_available_now(stream, folder, write_batch, "update" if is_keyed else "append")


def has_committed_batch(folder: Folder) -> bool:
    """Return whether the job in `folder` has committed at least one batch."""
    return bool((checkpoint_folder(folder) / "commits").names())


def checkpoint_folder(folder: Folder) -> Folder:
    """Return the checkpoint location of the job in `folder`."""
    return folder / "progress"


def _record_data_loss(
    folder: Folder, progress_updates: Iterable[StreamingQueryProgress]
) -> None:
    operators = (
        operator
        for progress in progress_updates
        for operator in progress.stateOperators
    )
    has_dropped_rows = any(operator.numRowsDroppedByWatermark for operator in operators)
    if has_dropped_rows and not (folder / _DATA_LOSS_MARKER).exists():
        folder.create_marker(_DATA_LOSS_MARKER)


def _raise_on_data_loss(folder: Folder) -> None:
    if (folder / _DATA_LOSS_MARKER).exists():
        raise OutOfOrderRowsError(
            f"rows came too late to be counted; rebuild {folder.path}"
        )
