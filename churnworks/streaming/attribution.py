"""Last-click attribution of orders.

Clicks can arrive arbitrarily late, so a stream-stream join would need unbounded state, and for a
hot key it would pair every order with every nearby click. Instead, orders and clicks are assigned
to time buckets the size of the attribution window and stored partitioned by month. Each micro-batch
recomputes only the (user_id, slot) buckets that its rows can affect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    month_number,
    with_parsed_time,
)
from churnworks.layers.silver import filter_valid_events
from churnworks.operators.frames import union_all
from churnworks.operators.joins import (
    filter_to_matching_periods,
    skew_lookup_join,
    with_keys_of,
)
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable, Table
from churnworks.streaming.runner import run_available_now

ATTRIBUTION_WINDOW_SECONDS = 1_800

_BUCKET_KEYS = ["user_id", "slot"]


def credit_orders_to_clicks(
    orders: DataFrame, events: DataFrame, folder: Folder
) -> DataFrame:
    """Return one row per raw order, with the user's last click in the preceding 30 minutes, if any."""
    timeline_table = Table(folder / "timeline", partition_by=["month"])
    matches_table = KeyedTable(folder / "matches", _BUCKET_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: BatchName) -> None:
        timeline_table.append(_assign_time_buckets(batch_df), batch_id)
        new_rows = timeline_table.read_batch(batch_id)

        def filter_affected_buckets(history: DataFrame) -> DataFrame:
            return with_keys_of(
                filter_to_matching_periods(history, new_rows, ["month"]),
                new_rows,
                _BUCKET_KEYS,
            )

        matches_table.upsert(
            _attribute_orders(
                timeline_table.read_with_related(batch_id, filter_affected_buckets)
            ),
            batch_id,
        )

    clicks = filter_valid_events(events.filter(F.col("action") == "click"))
    streams = [
        with_parsed_time(orders, "transaction_date").withColumn(
            "is_order", F.lit(True)
        ),
        clicks.withColumns({"id": F.col("event_id"), "is_order": F.lit(False)}),
    ]
    second = epoch_seconds(F.col("time")).alias("second")
    run_available_now(
        union_all(streams).select("user_id", "id", second, "is_order"),
        folder,
        write_batch,
        cache=True,
    )
    return matches_table.read().drop("slot")


def _assign_time_buckets(timeline: DataFrame) -> DataFrame:
    """Assign each order to its time bucket, and each click to its own bucket and the next.

    Clicks are deduplicated per user and second, keeping the highest id.
    """
    bucket = F.floor(F.col("second") / ATTRIBUTION_WINDOW_SECONDS)
    grouped_clicks = timeline.filter("NOT is_order").groupBy(
        "second", "user_id", "is_order"
    )
    deduped_clicks = grouped_clicks.agg(F.max("id").alias("id"))
    bucketed = [
        timeline.filter("is_order").withColumn("slot", bucket),
        deduped_clicks.withColumn("slot", F.explode(F.array(bucket, bucket + 1))),
    ]
    month = month_number(from_epoch_seconds(F.col("slot") * ATTRIBUTION_WINDOW_SECONDS))
    return union_all(bucketed).withColumn("month", month)


def _attribute_orders(timeline: DataFrame) -> DataFrame:
    click = F.when(~F.col("is_order"), F.struct("second", "id"))
    per_second = timeline.groupBy("second", *_BUCKET_KEYS).agg(
        F.max(click).alias("click")
    )
    # With one row per second, a window partition has at most 2 * ATTRIBUTION_WINDOW_SECONDS rows.
    last_click = F.max("click").over(Window.partitionBy(_BUCKET_KEYS).orderBy("second"))
    click_lookup = per_second.withColumn("click", last_click).filter(
        F.col("second") - F.col("click.second") <= ATTRIBUTION_WINDOW_SECONDS
    )
    return skew_lookup_join(
        timeline.filter("is_order"), click_lookup, [*_BUCKET_KEYS, "second"], "left"
    ).select(
        F.col("id").alias("order_id"),
        "user_id",
        from_epoch_seconds(F.col("second")).alias("ordered_at"),
        F.col("click.id").alias("click_id"),
        from_epoch_seconds(F.col("click.second")).alias("clicked_at"),
        "slot",
    )
