"""Approximate distinct counts and percentiles using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import start_of_month
from churnworks.layers.silver import filter_valid_events
from churnworks.schemas import LABEL, NUMERIC_FEATURES

# Up to 2^14 buckets per sketch gives a 0.8% standard error. Small sets use far less memory.
SKETCH_BITS = 14
ACTIVE_WINDOW_DAYS = (1, 7, 30)


def estimate_sessions(events: DataFrame) -> DataFrame:
    """Compute each customer's exact event count and approximate session count in one shuffle."""
    session_sketch = F.hll_sketch_agg(_hash_for_sketch("session_id"), SKETCH_BITS)
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(session_sketch).alias("session_estimate"),
        )
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per day with the event count and a bounded-size HLL sketch of user ids."""
    events_by_day = filter_valid_events(events).groupBy(
        F.col("time").cast("date").alias("activity_date")
    )
    user_sketch = F.hll_sketch_agg(_hash_for_sketch("user_id"), SKETCH_BITS).alias(
        "users"
    )
    return events_by_day.agg(F.count("*").alias("event_count"), user_sketch)


def estimate_active_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate active users over trailing windows ending on each day by merging daily sketches."""
    day_offset = F.col("age")
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("users")))
        )
        for days in window_days
    ]
    daily_estimates = exploded.groupBy(
        F.date_add("activity_date", day_offset).alias("activity_date")
    ).agg(
        F.max(F.when(day_offset == 0, F.col("event_count"))).alias("event_count"),
        *(
            estimate.alias(f"users_{days}d")
            for days, estimate in zip(window_days, estimates)
        ),
    )
    return daily_estimates.filter(F.col("event_count").isNotNull())


def estimate_monthly_buyer_turnover(orders: DataFrame) -> DataFrame:
    """Estimate the number of buyers retained, lost and gained month over month."""
    valid_orders = orders.select(
        "user_id", start_of_month(F.col("creation_date")).alias("order_month")
    ).dropna()
    monthly_sketches = valid_orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        F.theta_sketch_agg(_hash_for_sketch("user_id"), SKETCH_BITS).alias("buyers"),
    )
    month_offset = F.col("age")
    month_pairs = (
        monthly_sketches.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("order_month", month_offset).alias("order_month"))
        .agg(
            F.max(F.when(month_offset == 0, F.col("order_count"))).alias("order_count"),
            F.theta_union_agg(
                F.when(month_offset == 0, F.col("buyers")), SKETCH_BITS
            ).alias("now"),
            F.theta_union_agg(
                F.when(month_offset == 1, F.col("buyers")), SKETCH_BITS
            ).alias("before"),
        )
    )
    return month_pairs.filter(F.col("order_count").isNotNull()).select(
        "order_month",
        "order_count",
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias(
            "kept_buyers"
        ),
        F.theta_sketch_estimate(F.theta_difference("before", "now")).alias(
            "lost_buyers"
        ),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).alias(
            "gained_buyers"
        ),
    )


def estimate_feature_percentiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate numeric feature percentiles by label, with relative rank error `1 / accuracy`."""
    unpivoted = features.unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value")
    probabilities = [percentile / 100 for percentile in percentiles]
    profiles = unpivoted.groupBy("feature", LABEL).agg(
        F.count("value").alias("value_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.percentile_approx("value", probabilities, accuracy).alias("estimates"),
    )
    return profiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    ).select(
        "feature",
        LABEL,
        "pct",
        "value_count",
        "null_count",
        F.get("estimates", "at").alias("estimate"),
    )


def _hash_for_sketch(col_name: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
