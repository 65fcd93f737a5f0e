"""Page-level churn and conversion metrics. All inputs are silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import epoch_seconds
from churnworks.functions.urls import extract_url_path
from churnworks.layers.silver import filter_valid_events
from churnworks.operators.absorption import expected_outcomes
from churnworks.operators.frames import union_all
from churnworks.operators.joins import lookup_join
from churnworks.operators.running import with_sliced_running_totals
from churnworks.sources.scratch import materialize

CONVERSION_WINDOW_SECONDS = 600


def page_churn_rates(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the churn rate of each page's labelled visitors. `users` must be unique by id."""
    valid_events = events.filter(
        F.col("user_id").isNotNull() & F.col("url").isNotNull()
    )
    visits = valid_events.select(
        "user_id", extract_url_path(F.col("url")).alias("page")
    ).distinct()
    labelled_visits = lookup_join(
        visits, users.select("user_id", "churn").dropna(), ["user_id"]
    )
    return labelled_visits.groupBy("page").agg(
        F.count("*").alias("visitors"),
        F.sum("churn").alias("churned_visitors"),
        F.avg("churn").alias("churn_rate"),
    )


def compute_page_order_probability(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each page's order probability, modelling sessions as an absorbing Markov chain."""
    return expected_outcomes(page_moves(orders, events)).select(
        F.col("state").alias("page"),
        F.col("move_count").alias("event_count"),
        F.expr("least(greatest(value, 0D), 1D)").alias("order_probability"),
    )


def page_moves(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count page-to-page transitions and session exits with an order (outcome 1) or without (0)."""
    session_keys = ["session_id", "user_id"]
    sort_cols = ["second", "page"]
    page_events = materialize(
        filter_valid_events(
            events.filter("session_id IS NOT NULL AND url IS NOT NULL")
        ).select(
            *session_keys,
            epoch_seconds(F.col("time")).alias("second"),
            extract_url_path(F.col("url")).alias("page"),
        )
    )
    event_struct = F.struct(*sort_cols)
    page_transitions = (
        with_sliced_running_totals(
            page_events, session_keys, sort_cols, maxima={"previous": event_struct}
        )
        .select(
            F.col("previous.page").alias("state"), F.col("page").alias("next_state")
        )
        .dropna()
    )
    exit_events = (
        page_events.groupBy(session_keys)
        .agg(F.max(event_struct).alias("last"))
        .select("user_id", "last.*")
    )
    transitions = union_all(
        [page_transitions, _compute_visit_outcomes(exit_events, orders)]
    )
    return transitions.groupBy("state", "next_state", "outcome").agg(
        F.count("*").alias("move_count")
    )


def _compute_visit_outcomes(exit_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag whether an order follows each session's last event within the conversion window.

    Time is bucketed by the conversion window length, so only two orders need checking: the last
    one in the exit event's bucket and the first one in the next bucket.
    """
    second = F.col("second")
    bucket_offset = F.col("slots_ahead")
    bucket = F.floor(second / CONVERSION_WINDOW_SECONDS)
    candidate_orders = (
        orders.select("user_id", epoch_seconds(F.col("creation_date")).alias("second"))
        .withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy("user_id", (bucket - bucket_offset).alias("slot"))
        .agg(
            F.max(F.when(bucket_offset == 0, second)).alias("last_here"),
            F.min(F.when(bucket_offset == 1, second)).alias("first_next"),
        )
    )
    joined = lookup_join(
        exit_events.withColumn("slot", bucket),
        candidate_orders,
        ["user_id", "slot"],
        "left",
    )
    is_converted = (F.col("last_here") >= second) | (
        F.col("first_next") <= second + CONVERSION_WINDOW_SECONDS
    )
    return joined.select(
        F.col("page").alias("state"),
        F.when(is_converted, 1).otherwise(0).alias("outcome"),
    )
