"""Stream incoming files from a folder and parse their lines into records or rejects.

The parser is selected per file. External files contain one record per line. Multiline CSV fields and
NaN or infinite JSON numbers are allowed only in internal files, which a `LandingZone` writes.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from churnworks.functions.csv_lines import split_csv_line, parse_csv_record
from churnworks.functions.json_lines import parse_json_record
from churnworks.functions.times import from_epoch_seconds
from churnworks.operators.frames import union_all
from churnworks.schemas import Feed
from churnworks.sources.folders import Folder
from churnworks.sources.landing import (
    FILE_OPTIONS,
    has_only_internal_files,
    is_internal_file,
)
from churnworks.sources.scratch import materialize

# Cap the micro-batch size so that a restart reprocesses one batch rather than the whole backlog.
BYTES_PER_BATCH = 256 * 2**30

# Only the CSV source can skip each file's first line in a stream. A line never contains a line
# terminator, so using one as the separator, quote and escape character returns each line intact.
_WHOLE_LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": "\r", "escape": "\r"}


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def landing_time() -> Column:
    """Return the source file's modification time, in UTC, as `landed_at`."""
    return from_epoch_seconds(F.unix_seconds("_metadata.file_modification_time")).alias(
        "landed_at"
    )


def with_parsed_record(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a `record` struct parsed from `line` (given its `file_name`); null for rejected lines.

    The struct has the feed's columns plus `new_fields`, mapping undeclared fields to their JSON.
    """
    if feed.file_format == "json":
        return lines_df.withColumn("record", _json_record(feed))
    split_df = lines_df.withColumn(
        "cells", split_csv_line(F.col("line"), len(feed.columns))
    )
    record = parse_csv_record(
        "cells", feed.columns, _null_field_map().alias("new_fields")
    )
    return split_df.withColumn("record", record).drop("cells")


def read_arrivals(
    folder: Folder, feed: Feed, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the contents of all files under a folder, as input for `parse_arrivals`."""
    lines_df = (
        _stream_reader(folder, bytes_per_batch).schema("line string").text(folder.path)
    )
    if feed.file_format == "json":
        return _with_file_metadata(lines_df)
    return union_all(
        [
            _filter_external_lines(lines_df),
            _read_internal_csv_records(folder, feed, bytes_per_batch),
        ]
    )


def parse_arrivals(
    batch_df: DataFrame, feed: Feed, source: Folder | None = None
) -> DataFrame:
    """Parse a batch into feed columns, `new_fields`, `landed_at`, `file_name` and `rejected_line`.

    `rejected_line` is null for valid records. Blank lines and CSV headers are dropped.

    Finding the headers of external files requires a full scan of the batch. The scan is skipped if
    `source`, the folder the batch was read from, contains only internal files.
    """
    headerless = feed.file_format == "json" or (
        source is not None and has_only_internal_files(source)
    )
    parsed_df = _parse_records(
        batch_df if headerless else _drop_headers(batch_df), feed
    )
    rejected_line = F.when(F.col("record").isNull(), F.col("line")).alias(
        "rejected_line"
    )
    return parsed_df.select("record.*", "landed_at", "file_name", rejected_line)


def read_records(folder: Folder, feed: Feed) -> DataFrame:
    """Stream valid records with `landed_at`, in landing order, as input for the streaming jobs."""
    if feed.file_format == "json":
        raw_df = read_arrivals(folder, feed)
    else:
        lines_df = (
            _stream_reader(folder)
            .schema("line string")
            .options(**_WHOLE_LINE_OPTIONS)
            .csv(folder.path)
        )
        raw_df = union_all(
            [_filter_external_lines(lines_df), _read_internal_csv_records(folder, feed)]
        )
    valid_df = _parse_records(raw_df, feed).filter("record IS NOT NULL")
    return valid_df.select("record.*", "landed_at").drop("new_fields")


@cache
def _json_record(feed: Feed) -> Column:
    """Build the JSON parsing expression. It is large, so it is cached and reused across batches."""
    return parse_json_record(
        F.col("line"), feed.schema, is_internal_file(F.col("file_name"))
    )


def _stream_reader(
    folder: Folder, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    return folder.spark.readStream.options(
        recursiveFileLookup="true",
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = {
        "file_name": "_metadata.file_path",
        "split_start": "_metadata.file_block_start",
    }
    return df.select(
        "*", landing_time(), *(F.col(metadata[name]).alias(name) for name in metadata)
    )


def _filter_external_lines(lines_df: DataFrame) -> DataFrame:
    return _with_file_metadata(lines_df).filter(~is_internal_file(F.col("file_name")))


def _read_internal_csv_records(
    folder: Folder, feed: Feed, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    reader = _stream_reader(folder, bytes_per_batch).schema(
        StructType(list(feed.schema)).add("line", "string")
    )
    df = reader.options(**FILE_OPTIONS["csv"], columnNameOfCorruptRecord="line").csv(
        folder.path
    )
    record = F.when(
        F.col("line").isNull(), _with_null_new_fields(F.struct(*feed.columns))
    )
    internal_df = _with_file_metadata(df).filter(is_internal_file(F.col("file_name")))
    return internal_df.withColumn("own_record", record).drop(*feed.columns)


def _with_null_new_fields(record: Column) -> Column:
    return record.withField("new_fields", _null_field_map())


def _null_field_map() -> Column:
    return F.lit(None).cast("map<string, string>")


def _drop_headers(batch_df: DataFrame) -> DataFrame:
    """Drop the first non-blank line of each external file, whichever split contains it."""
    indexed_df = batch_df.withColumn("place", F.monotonically_increasing_id())
    non_blank_df = indexed_df.filter(
        ~is_blank(F.col("line")) & ~is_internal_file(F.col("file_name"))
    )
    first_per_split_df = non_blank_df.groupBy("file_name", "split_start").agg(
        F.min("place").alias("place")
    )
    headers_df = first_per_split_df.groupBy("file_name").agg(
        F.min_by("place", "split_start").alias("place")
    )
    return indexed_df.join(materialize(headers_df.select("place")), "place", "anti")


def _parse_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    parsed_df = with_parsed_record(
        raw_df.filter(~is_blank(F.col("line")).eqNullSafe(True)), feed
    )
    if feed.file_format == "json":
        return parsed_df
    return parsed_df.withColumn("record", F.coalesce("own_record", "record"))
