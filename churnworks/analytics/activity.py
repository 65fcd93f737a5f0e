"""Reports on customer site activity and order conversion. All inputs are silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.ordering import nulls_last
from churnworks.functions.times import (
    HOUR,
    WEEK,
    epoch_seconds,
    from_epoch_seconds,
    parse_time,
)
from churnworks.layers.silver import filter_valid_events
from churnworks.operators.frames import union_all
from churnworks.operators.joins import skew_lookup_join
from churnworks.operators.running import with_running_totals, with_sliced_running_totals

# List order breaks ties between timeline entries with the same timestamp.
TIMELINE_ACTIVITY_TYPES = ["signup", "event", "order"]
LOOKBACK_SECONDS = {"events_last_hour": HOUR, "events_last_week": WEEK}


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return start/end times, event counts and entry/exit URLs per reported session and user."""
    session_events = events.filter(F.col("session_id").isNotNull()).withColumn(
        "time", parse_time("date")
    )
    time, url = F.col("time"), F.col("url")
    sessions = session_events.groupBy("session_id", "user_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("action") == "view").alias("view_count"),
        F.count_if(F.col("action") == "click").alias("click_count"),
        F.min(F.when(time.isNotNull(), nulls_last(time=time, url=url))).alias("entry"),
        F.max(F.when(time.isNotNull(), F.struct(time, url))).alias("exit"),
    )
    boundary_cols = {
        "started_at": F.col("entry.time"),
        "ended_at": F.col("exit.time"),
        "entry_url": F.col("entry.url"),
        "exit_url": F.col("exit.url"),
    }
    return sessions.withColumns(boundary_cols).drop("entry", "exit")


def customer_timeline(
    users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Combine sign-ups, events and orders into a sequentially numbered timeline per customer."""

    def select_entries(
        df: DataFrame, activity_type: str, id_col: str, time_col: str
    ) -> DataFrame:
        return df.filter(f"user_id IS NOT NULL AND {time_col} IS NOT NULL").select(
            "user_id",
            epoch_seconds(F.col(time_col)).alias("second"),
            F.lit(TIMELINE_ACTIVITY_TYPES.index(activity_type)).alias("kind_no"),
            F.col(id_col).alias("record_id"),
        )

    timeline = union_all(
        [
            select_entries(users, "signup", "user_id", "creation_date"),
            select_entries(filter_valid_events(events), "event", "event_id", "time"),
            select_entries(orders, "order", "order_id", "creation_date"),
        ]
    )
    running_totals = with_sliced_running_totals(
        timeline,
        keys=["user_id"],
        order=["second", "kind_no", F.asc_nulls_last("record_id")],
        sums={"entries_before": F.lit(1)},
        maxima={"previous_second": F.col("second")},
    )
    return running_totals.select(
        "user_id",
        (F.col("entries_before") + 1).alias("seq_no"),
        F.get(F.lit(TIMELINE_ACTIVITY_TYPES), "kind_no").alias("kind"),
        "record_id",
        from_epoch_seconds(F.col("second")).alias("happened_at"),
        (F.col("second") - F.col("previous_second")).alias("seconds_since_previous"),
    )


def activity_before_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each order with its customer's past-hour/past-week event counts and last event time.

    To avoid a range join between orders and events, each count is computed as the difference
    between the customer's cumulative event counts at the end and start of the lookback window.
    """
    timed_orders = orders.withColumn(
        "order_second", epoch_seconds(F.col("creation_date"))
    )
    join_keys = ["user_id", "order_second"]
    cumulative_counts = _compute_cumulative_event_counts(
        timed_orders.select(join_keys).dropna().distinct(), events
    )

    def value_at_offset(offset: int, col_name: str) -> Column:
        return F.max(F.when(F.col("span") == offset, F.col(col_name)))

    activity = cumulative_counts.groupBy(join_keys).agg(
        *(
            (
                value_at_offset(-1, "events_before")
                - value_at_offset(offset, "events_before")
            ).alias(name)
            for name, offset in LOOKBACK_SECONDS.items()
        ),
        from_epoch_seconds(value_at_offset(-1, "last_second")).alias("last_event_at"),
    )
    return skew_lookup_join(timed_orders, activity, join_keys, "left").select(
        "order_id",
        "user_id",
        F.col("creation_date").alias("ordered_at"),
        *(F.zeroifnull(name).alias(name) for name in LOOKBACK_SECONDS),
        "last_event_at",
    )


def compute_daily_funnel(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count customers per day at each sequential funnel stage: view, click, order."""
    funnel_events = events.filter(F.col("action").isin("view", "click"))
    steps = union_all(
        [
            funnel_events.select("user_id", "action", parse_time("date").alias("time")),
            orders.selectExpr("user_id", "'order' AS action", "creation_date AS time"),
        ]
    ).filter(F.col("user_id").isNotNull())

    def action_time(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("time"))

    daily_activity = steps.groupBy(
        "user_id", F.col("time").cast("date").alias("activity_date")
    ).agg(
        F.min(action_time("view")).alias("first_view"),
        # The set is bounded even for very active users: a day has at most 86,400 distinct times.
        F.collect_set(action_time("click")).alias("clicks"),
        F.max(action_time("order")).alias("last_order"),
    )
    click_after_view = F.array_min(
        F.filter("clicks", lambda time: time >= F.col("first_view"))
    )
    viewers = daily_activity.filter(F.col("first_view").isNotNull()).withColumn(
        "click", click_after_view
    )
    return viewers.groupBy("activity_date").agg(
        F.count("*").alias("viewers"),
        F.count("click").alias("clickers"),
        F.count_if(F.col("last_order") >= F.col("click")).alias("buyers"),
    )


def _compute_cumulative_event_counts(
    order_seconds: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the user's events strictly before `order_second - span`, for each offset `span`.

    An offset of -1 includes events in the same second as the order.
    """
    offsets = F.explode(F.lit([-1, *LOOKBACK_SECONDS.values()]))
    window_bounds = order_seconds.withColumn("span", offsets).withColumn(
        "second", F.col("order_second") - F.col("span")
    )
    events_per_second = (
        filter_valid_events(events)
        .groupBy("user_id", epoch_seconds(F.col("time")).alias("second"))
        .agg(F.count("*").alias("events"))
    )
    # A user has at most four rows per second, so each user-week partition fits in one task.
    running_totals = with_running_totals(
        union_all([window_bounds, events_per_second]),
        keys=["user_id"],
        block=F.floor(F.col("second") / WEEK),
        order=["second", F.asc_nulls_first("events")],
        sums={"events_before": F.col("events")},
        maxima={"last_second": F.when(F.col("events").isNotNull(), F.col("second"))},
    )
    return running_totals.filter(F.col("span").isNotNull())
