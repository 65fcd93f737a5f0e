"""Quarantine raw values that are cast to null during cleaning, to prevent silent data loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.numbers import truncate
from churnworks.functions.times import parse_time
from churnworks.operators.frames import union_all
from churnworks.schemas import Feed
from churnworks.sources.warehouse import Warehouse


def cast_failures(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return one row per failed timestamp or numeric cast, with the full raw record as JSON."""
    failure_structs = [
        _cast_failure_struct(name, parse_time(name), "bad_time", text=F.col(name))
        for name in feed.time_columns
    ] + [
        _cast_failure_struct(name, truncate(name), "bad_number", number=F.col(name))
        for name in feed.number_columns
    ]
    exploded_df = raw_df.withColumn("finding", F.explode(F.array(*failure_structs)))
    return exploded_df.filter(F.col("finding").isNotNull()).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.id_column).alias("record_id"),
        "finding.*",
        F.to_json(F.struct(*raw_df.columns)).alias("raw_record"),
    )


def quarantine_cast_failures(
    warehouse: Warehouse, feed_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Overwrite `quarantine_casts` with the cast failures from all feeds and return the table."""
    failures_df = union_all(
        cast_failures(feed, raw_df) for feed, raw_df in feed_dfs.items()
    )
    return warehouse.replace_table("quarantine_casts", failures_df)


def _cast_failure_struct(
    col_name: str,
    cast_expr: Column,
    reason: str,
    text: Column | None = None,
    number: Column | None = None,
) -> Column:
    failure_struct = F.struct(
        F.lit(col_name).alias("column_name"),
        F.lit(reason).alias("reason"),
        F.lit(text).cast("string").alias("raw_text"),
        F.lit(number).cast("double").alias("raw_number"),
    )
    return F.when(F.col(col_name).isNotNull() & cast_expr.isNull(), failure_struct)
