"""Cohort retention and survival analysis. All inputs are silver tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.times import days_before, start_of_month, parse_time
from churnworks.operators.frames import union_all


def compute_cohort_retention(
    users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with an order or event, by month."""
    user_cohorts = (
        users.dropna(subset=["user_id", "creation_date"])
        .groupBy("user_id")
        .agg(start_of_month(F.min("creation_date")).alias("cohort_month"))
    )
    activity = union_all(
        df.select("user_id", start_of_month(time).alias("activity_month"))
        for df, time in [(orders, F.col("creation_date")), (events, parse_time("date"))]
    )
    active_counts = (
        activity.distinct()
        .join(user_cohorts, "user_id")
        .filter(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def compute_survival_by_channel(users: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per sales channel. Expects one row per user.

    Tenure runs from sign-up to last activity. Churners are treated as churning at their last
    activity; all other customers are right-censored at that point.
    """
    tenure = days_before(
        F.col("last_activity_date").cast("date"), F.col("creation_date")
    )
    tenure_counts = (
        users.select("canal", tenure.alias("tenure_days"), "churn")
        .filter((F.col("tenure_days") >= 0) & F.col("churn").isNotNull())
        .groupBy("canal", "tenure_days")
        .agg(F.count("*").alias("users"), F.sum("churn").alias("churned"))
    )
    # Window partitions stay small because each channel has at most one row per day of tenure.
    channel_window = Window.partitionBy("canal")
    at_risk = F.sum("users").over(channel_window.orderBy(F.desc("tenure_days")))
    conditional_survival = 1 - F.col("churned") / F.col("at_risk")
    return (
        tenure_counts.select(
            "canal", "tenure_days", at_risk.alias("at_risk"), "churned"
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(channel_window.orderBy("tenure_days")),
        )
    )
