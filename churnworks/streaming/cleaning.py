"""Streaming data cleaning that quarantines invalid rows and captures schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.json_lines import explode_json_fields
from churnworks.layers import silver
from churnworks.operators.frames import union_all
from churnworks.schemas import ORDERS, Feed
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import Table
from churnworks.streaming.runner import run_available_now, write_stream_to_table

# Required order columns, mapped to the error code reported when they are null.
ORDER_PROBLEMS = {
    "user_id": "no_user",
    "creation_date": "bad_time",
    "amount": "bad_amount",
    "item_count": "bad_item_count",
}


def clean_orders(orders: DataFrame, folder: Folder) -> tuple[DataFrame, DataFrame]:
    """Append valid orders to a silver table and invalid ones to a quarantine table; return both.

    Quarantined rows have the silver columns plus `problem` (the first failed check) and `raw`
    (the original values).
    """
    silver_table = Table(folder / "silver")
    quarantine_table = Table(folder / "quarantine")
    typed_orders = silver.clean(
        ORDERS, orders.withColumn("raw", F.struct(*orders.columns)), keep=["raw"]
    )
    null_checks = [
        F.when(F.col(col_name).isNull(), error_code)
        for col_name, error_code in ORDER_PROBLEMS.items()
    ]

    def write_batch(batch_df: DataFrame, batch_id: BatchName) -> None:
        silver_table.append(
            batch_df.filter(F.col("problem").isNull()).drop("raw", "problem"), batch_id
        )
        quarantine_table.append(batch_df.filter(F.col("problem").isNotNull()), batch_id)

    run_available_now(
        typed_orders.withColumn("problem", F.coalesce(*null_checks)),
        folder,
        write_batch,
        cache=True,
    )
    return silver_table.read(), quarantine_table.read()


def undeclared_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-null top-level fields of numbered JSON lines that are not in the feed's schema."""
    fields = explode_json_fields(lines, "line")
    return fields.filter(
        F.col("kind").isNotNull() & ~F.col("name").isin(feed.columns)
    ).select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "line_no",
        F.col("name").alias("field_name"),
        "kind",
        F.col("text").alias("field_value"),
    )


def keep_new_fields(lines: Mapping[Feed, DataFrame], folder: Folder) -> DataFrame:
    """Append the undeclared fields in each feed's JSON lines stream to a table and return its rows."""
    table = Table(folder / "new_fields")
    write_stream_to_table(
        union_all(undeclared_fields(lines[feed], feed) for feed in lines), folder, table
    )
    return table.read()
