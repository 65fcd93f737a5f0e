"""Archive source files as a table of numbered lines, and restore them from it.

The file audits read this table (file_name, line_no, line, landed_at). It also contains enough to
restore the files, so that ingestion can be rerun from the archive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnworks.operators.running import with_running_totals
from churnworks.schemas import Feed
from churnworks.sources.arrivals import is_blank, landing_time
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize

LINES_PER_CHUNK = 250_000


def archive_lines(folder: Folder) -> DataFrame:
    """Read each file under `folder` as lines numbered from 1; `file_name` is its relative path."""
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{folder.depth}}}", ""
    )
    lines_df = folder.spark.read.text(folder.path, recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
        landing_time(),
    )
    numbered_df = with_running_totals(
        materialize(lines_df),
        keys=["file_name"],
        block=F.col("split_start"),
        order=["read_order"],
        sums={"lines_before": F.lit(1)},
    )
    line_no = (F.col("lines_before") + 1).cast("int")
    return numbered_df.select(
        "file_name", line_no.alias("line_no"), "line", "landed_at"
    )


def restore_files(
    lines_df: DataFrame,
    feed: Feed,
    folder: Folder,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Append the archived files to a folder, each in its own `file_name=<name>` partition.

    Large files are split into chunks so that no single task has to write all of one. Every chunk
    of a CSV file starts with a header.
    """
    chunk_id = F.floor(F.col("line_no") / lines_per_piece)
    chunks_df = lines_df.select(
        _safe_folder_name("file_name"), chunk_id.alias("piece"), "line_no", "line"
    )
    if feed.file_format == "csv":
        chunks_df = chunks_df.unionByName(_continuation_chunk_headers(chunks_df, feed))
    sorted_df = chunks_df.repartition("file_name", "piece").sortWithinPartitions(
        "file_name", "piece", F.asc_nulls_first("line_no")
    )
    sorted_df.drop("line_no").write.mode("append").partitionBy(
        "file_name", "piece"
    ).text(folder.path)


def _safe_folder_name(column: str) -> Column:
    """Sanitize and truncate a name for any file system, appending a hash if that changes it."""
    sanitized = F.left(F.regexp_replace(column, r"[^\w.-]", "_"), F.lit(100))
    with_hash = F.concat_ws("-", sanitized, F.sha1(column))
    return (
        F.when(sanitized == F.col(column), sanitized).otherwise(with_hash).alias(column)
    )


def _continuation_chunk_headers(chunks_df: DataFrame, feed: Feed) -> DataFrame:
    non_blank_df = (
        chunks_df.filter(~is_blank(F.col("line")))
        .select("file_name", "piece")
        .distinct()
    )
    is_continuation = F.col("piece") > F.min("piece").over(
        Window.partitionBy("file_name")
    )
    continuation_df = (
        non_blank_df.withColumn("is_later", is_continuation)
        .filter("is_later")
        .drop("is_later")
    )
    return continuation_df.withColumns(
        {"line_no": F.lit(None), "line": F.lit(",".join(feed.columns))}
    )
