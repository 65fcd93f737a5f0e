"""Audit landed files using their archived lines (see `sources.line_archive`)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.json_lines import explode_json_fields
from churnworks.operators.frames import union_all
from churnworks.operators.joins import lookup_join
from churnworks.operators.running import with_running_totals
from churnworks.schemas import Feed
from churnworks.sources.arrivals import is_blank, with_parsed_record
from churnworks.sources.scratch import materialize

_LINES_PER_BLOCK = 100_000
_FILE_KEYS = ["feed", "file_name"]


def audit_files(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count valid, skipped and rejected lines per file, and link duplicates to their original."""
    files_df = materialize(
        _summarize_files(
            union_all(
                _extract_line_metadata(lines_by_feed[feed], feed)
                for feed in lines_by_feed
            )
        )
    )
    content_keys = ["feed", "fingerprint"]
    earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"]
    originals_df = files_df.groupBy(content_keys).agg(earliest_file.alias("original"))
    return lookup_join(files_df, originals_df, content_keys).select(
        *_FILE_KEYS,
        "landed_at",
        "line_count",
        "skipped_lines",
        "good_lines",
        F.expr("line_count - skipped_lines - good_lines").alias("rejected_lines"),
        F.nullif("original", "file_name").alias("copy_of"),
    )


def infer_json_schema(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the type, counts and first arrival time of each top-level field in the valid lines."""
    fields_df = explode_json_fields(lines_df, "line")
    as_bigint = F.when(
        F.col("text").rlike("^-?[0-9]+$"), F.col("text").try_cast("bigint")
    )
    number_type = F.when(as_bigint.isNotNull(), "bigint").otherwise("double")
    value_type = F.when(F.col("kind") == "number", number_type).otherwise(F.col("kind"))
    type_counts_df = fields_df.groupBy(
        F.col("name").alias("field_name"), value_type.alias("type")
    ).agg(F.count("*").alias("values"), F.min("landed_at").alias("landed_at"))
    inferred_type = (
        F.when(F.count("type") == 1, F.min("type"))
        .when(F.bool_and(F.col("type").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy(F.lit(feed.name).alias("feed"), "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("values").alias("present_count"),
        F.sum(F.when(F.col("type").isNull(), F.col("values")).otherwise(0)).alias(
            "null_count"
        ),
        F.min("landed_at").alias("first_landed_at"),
    )


def _extract_line_metadata(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace each line with its metadata and hash to avoid shuffling the raw text."""
    line = F.col("line")
    metadata_cols = {
        "feed": F.lit(feed.name),
        "has_header": F.lit(feed.file_format == "csv"),
        "blank": is_blank(line),
        "parses": F.col("record").isNotNull(),
        "digest": F.unhex(F.md5(line)),
    }
    return (
        with_parsed_record(lines_df, feed)
        .withColumns(metadata_cols)
        .drop("line", "record")
    )


def _summarize_files(metadata_df: DataFrame) -> DataFrame:
    """Return each file's arrival time, line counts and 128-bit content fingerprint.

    Each line is hashed with its position, and the hashes are XORed in any order, so no task needs
    a whole file. Positions are recomputed because line numbers may have gaps.
    """
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    sums = {"position": F.lit(1), "blanks_before": F.col("blank").cast("int")}
    indexed_df = with_running_totals(metadata_df, _FILE_KEYS, block, ["line_no"], sums)
    is_skipped = F.expr("blank OR has_header AND blanks_before = position")
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "position", "digest")) for seed in range(2)
    ]
    return indexed_df.groupBy(_FILE_KEYS).agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.count_if(is_skipped).alias("skipped_lines"),
        F.count_if(F.col("parses") & ~is_skipped).alias("good_lines"),
        F.struct(*hash_parts).alias("fingerprint"),
    )
