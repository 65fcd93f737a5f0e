"""Per-customer totals and churn scores, updated incrementally from the raw streams.

Running totals are kept in the state store, and each micro-batch upserts only the customers that
changed. There is no watermark because rows are accepted however late they arrive.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.layers import gold, silver, totals
from churnworks.modeling.formula import Model
from churnworks.modeling.scoring import with_scores
from churnworks.operators.frames import union_all
from churnworks.schemas import ORDERS, USERS
from churnworks.sources.folders import Folder
from churnworks.sources.tables import KeyedTable
from churnworks.streaming.dedup import drop_local_duplicates
from churnworks.streaming.runner import write_stream_to_table


def track_order_totals(orders: DataFrame, folder: Folder) -> DataFrame:
    """Maintain the order count, total amount, item count and last order time per user_id."""
    partials = totals.to_order_partials(silver.clean(ORDERS, orders))
    return _upsert_users(totals.aggregate_order_totals(partials), folder)


def track_event_totals(events: DataFrame, folder: Folder) -> DataFrame:
    """Maintain the first platform, event count, exact session count and last event per user_id."""
    partials = union_all([totals.to_event_partials(events), _new_sessions(events)])
    event_totals = totals.with_platform(
        partials.groupBy("user_id").agg(*_event_and_session_aggregates())
    )
    return _upsert_users(
        event_totals.select("user_id", *totals.EVENT_TOTAL_COLUMNS), folder
    )


def track_churn_scores(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    folder: Folder,
    model: Model | None,
    as_of: date | None = None,
) -> DataFrame:
    """Score each customer with a user record, an order and an event, rescoring as new rows arrive."""
    passthrough_cols = ["landed_at"]
    has_user_id = F.col("user_id").isNotNull()
    user_record = F.struct("landed_at", *USERS.columns).alias("record")
    partials = [
        users.select(F.col("id").alias("user_id"), user_record, "landed_at"),
        totals.to_order_partials(
            silver.clean(ORDERS, orders, keep=passthrough_cols), keep=passthrough_cols
        ),
        totals.to_event_partials(events, keep=passthrough_cols),
        # Spark won't push a filter below the stateful dedup, which would keep anonymous sessions forever.
        _new_sessions(events.filter(has_user_id)),
    ]
    customers = (
        union_all(partials)
        .filter(has_user_id)
        .groupBy("user_id")
        .agg(
            F.max("record").alias("record"),
            *totals.order_merge_exprs(),
            *_event_and_session_aggregates(),
            F.max("landed_at").alias("updated_at"),
        )
        .filter("record IS NOT NULL AND order_count > 0 AND event_count > 0")
    )
    metric_cols = [
        *totals.ORDER_TOTAL_COLUMNS,
        *totals.EVENT_TOTAL_COLUMNS,
        "updated_at",
    ]
    records = totals.with_platform(customers).select("record.*", *metric_cols)
    features = gold.with_recency(silver.clean(USERS, records, keep=metric_cols), as_of)
    scores = with_scores(features, model).select(
        "user_id",
        "order_count",
        "event_count",
        "score",
        "churn_prediction",
        "updated_at",
    )
    return _upsert_users(scores, folder)


def _new_sessions(events: DataFrame) -> DataFrame:
    """Emit one row for the first occurrence of each (user_id, session_id).

    Structured Streaming doesn't support distinct counts. Deduplicating stores each session as its
    own state entry, rather than in a set that grows without bound for a hot key.
    """
    sessions = events.select("user_id", "session_id").filter(
        F.col("session_id").isNotNull()
    )
    return (
        drop_local_duplicates(sessions)
        .dropDuplicates()
        .withColumn("is_new_session", F.lit(True))
    )


def _event_and_session_aggregates() -> list[Column]:
    return [
        *totals.event_merge_exprs(),
        F.count("is_new_session").alias("session_count"),
    ]


def _upsert_users(updates: DataFrame, folder: Folder) -> DataFrame:
    table = KeyedTable(folder / "customers", ["user_id"])
    write_stream_to_table(updates, folder, table)
    return table.read()
