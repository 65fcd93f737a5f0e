"""Order and event totals for each customer.

Each order or event is first converted to a partial aggregate, or *partial*. Merging partials yields
another partial, so the batch build, incremental refresh, snapshots and streams all share the same
aggregate expressions, and all of them pre-aggregate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.ordering import nulls_last
from churnworks.functions.times import parse_time

ORDER_TOTAL_COLUMNS = ("order_count", "total_amount", "total_item", "last_transaction")
EVENT_TOTAL_COLUMNS = ("platform", "event_count", "session_count", "last_event")


def to_order_partials(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each silver order to a partial aggregate."""
    return orders.select(
        "user_id",
        F.lit(1).alias("order_count"),
        F.col("amount").alias("total_amount"),
        F.col("item_count").alias("total_item"),
        F.col("creation_date").alias("last_transaction"),
        *keep,
    )


def to_event_partials(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each event to a partial aggregate."""
    parsed_df = events.withColumn("last_event", parse_time("date"))
    first_event = nulls_last(
        time=F.col("last_event"), event_id=F.col("event_id"), platform=F.col("platform")
    )
    return parsed_df.select(
        "user_id",
        first_event.alias("first_event"),
        F.lit(1).alias("event_count"),
        "last_event",
        *keep,
    )


def order_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge order partials."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("total_item").alias("total_item"),
        F.max("last_transaction").alias("last_transaction"),
    ]


def event_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge event partials."""
    return [
        F.min("first_event").alias("first_event"),
        F.sum("event_count").alias("event_count"),
        F.max("last_event").alias("last_event"),
    ]


def with_platform(parts: DataFrame) -> DataFrame:
    """Replace `first_event` (the first by time, id and platform) with its `platform` field."""
    return parts.withColumn("platform", F.col("first_event.platform")).drop(
        "first_event"
    )


def aggregate_order_totals(parts: DataFrame) -> DataFrame:
    """Aggregate order partials into `ORDER_TOTAL_COLUMNS` per user_id."""
    return parts.groupBy("user_id").agg(*order_merge_exprs())


def merge_event_partials_by_user(parts: DataFrame) -> DataFrame:
    """Merge event partials into one partial per user_id."""
    return parts.groupBy("user_id").agg(*event_merge_exprs())


def aggregate_event_totals(parts: DataFrame, sessions: DataFrame) -> DataFrame:
    """`EVENT_TOTALS` for each non-null user_id; `sessions` holds their (user_id, session_id).

    Finding the first event takes an aggregate that sorts. The sessions are counted apart from it,
    by hashing, which spreads a busy account by session and shuffles nothing but the two ids.
    """
    session_counts = sessions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count")
    )
    event_totals = with_platform(
        merge_event_partials_by_user(parts.filter("user_id IS NOT NULL"))
    )
    # Every user has a count, but a left join can be optimized away when session_count is unused.
    return event_totals.join(session_counts, "user_id", "left").select(
        "user_id", *EVENT_TOTAL_COLUMNS
    )
