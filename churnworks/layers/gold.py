"""Gold: the churn feature table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import days_before
from churnworks.layers import totals
from churnworks.operators.joins import skew_lookup_join
from churnworks.sources.warehouse import Warehouse

FEATURE_TABLE = "gold_churn_features"

# Maps each recency feature to its source timestamp column.
_RECENCY_COLUMNS = {
    "days_since_creation": "creation_date",
    "days_since_last_activity": "last_activity_date",
    "days_last_event": "last_event",
}


def compute_churn_features(
    users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the silver rows of users who have both orders and events, with totals and recency.

    Recency is relative to `as_of`, which defaults to today.
    """
    return with_recency(join_totals(users, *_totals(orders, events)), as_of)


def current_features(
    users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute churn features for deduplicated `users`, as returned by `silver.current_users`.

    Unlike in `compute_churn_features`, the join key cannot be skewed, so all three inputs are
    joined using the partitioning from their aggregations.
    """
    order_totals, event_totals = _totals(orders, events)
    return with_recency(
        users.join(order_totals, "user_id").join(event_totals, "user_id"), as_of
    )


def build_feature_table(
    warehouse: Warehouse,
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the feature table with the result of `compute_churn_features` and return it."""
    return warehouse.replace_table(
        FEATURE_TABLE, compute_churn_features(users, orders, events, as_of)
    )


def join_totals(
    users: DataFrame, order_totals: DataFrame, event_totals: DataFrame
) -> DataFrame:
    """Inner join users to order and event totals. `users` may be heavily skewed on `user_id`."""
    active_totals = order_totals.join(event_totals, "user_id")
    return skew_lookup_join(
        users.filter(F.col("user_id").isNotNull()), active_totals, ["user_id"]
    )


def with_recency(df: DataFrame, as_of: date | Column | None) -> DataFrame:
    """Add the calendar days from sign-up, last activity and last event to `as_of` or today."""
    as_of_date = F.current_date() if as_of is None else F.lit(as_of)
    return df.withColumns(
        {
            name: days_before(as_of_date, F.col(source))
            for name, source in _RECENCY_COLUMNS.items()
        }
    )


def compute_totals_for_all_users(
    users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row of totals per user id, including users excluded from the feature table."""
    order_totals, event_totals = _totals(orders, events)
    user_ids = users.select("user_id").dropna().distinct()
    joined_df = user_ids.join(order_totals, "user_id", "left").join(
        event_totals, "user_id", "left"
    )
    has_orders = F.col("order_count").isNotNull()
    has_events = F.col("event_count").isNotNull()
    coverage = (
        F.when(has_orders & has_events, "both")
        .when(has_orders, "orders_only")
        .when(has_events, "events_only")
        .otherwise("neither")
    )
    return joined_df.select(
        "user_id",
        coverage.alias("coverage"),
        *totals.ORDER_TOTAL_COLUMNS,
        *totals.EVENT_TOTAL_COLUMNS
    ).fillna(0, ["order_count", "event_count", "session_count"])


def _totals(orders: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    order_totals = totals.aggregate_order_totals(totals.to_order_partials(orders))
    return order_totals, totals.aggregate_event_totals(
        totals.to_event_partials(events), sessions=events
    )
