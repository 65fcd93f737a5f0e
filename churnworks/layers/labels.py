"""Synthetic churn labels, sampled using a business rule, for users without an observed label."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.draws import uniform
from churnworks.functions.times import days_before, parse_time
from churnworks.layers import totals
from churnworks.operators.joins import skew_lookup_join
from churnworks.schemas import USERS
from churnworks.sources.landing import LandingZone

# Labelling rule: customers matching any of these conditions get the higher churn percentage.
RISK_CONDITIONS = (
    "order_count >= 5 AND platform = 'ios'",
    "order_count = 3 AND gender = 0",
    "order_count = 2 AND gender = 1 AND age_group <= 3",
    "item_total <= 1 AND platform = 'android'",
    "item_total >= 10 AND platform = 'ios'",
    "action_count >= 4",
    "country = 'USA'",
    "account_age_days >= 90",
    "age_group >= 7 AND gender = 0",
    "age_group <= 2 AND gender = 1",
)
AT_RISK_PERCENT = 85
BASE_PERCENT = 25


def with_churn_percent(
    users: DataFrame, orders: DataFrame, events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return raw users who have orders and events, with activity metrics and `churn_proba`."""
    order_totals = orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"), F.sum("item_count").alias("item_total")
    )
    event_totals = totals.merge_event_partials_by_user(totals.to_event_partials(events))
    event_totals = totals.with_platform(event_totals).select(
        "user_id", F.col("event_count").alias("action_count"), "platform"
    )
    activity = order_totals.join(event_totals, "user_id").withColumnRenamed(
        "user_id", "id"
    )

    account_age = days_before(F.lit(as_of or date.today()), parse_time("creation_date"))
    active_users = skew_lookup_join(
        users.filter(F.col("id").isNotNull()), activity, ["id"]
    )
    enriched_users = active_users.withColumn("account_age_days", account_age)
    return enriched_users.withColumn("churn_proba", _churn_percent())


def label_users(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return raw users who have orders and events, with `churn` resampled for each id."""
    churn_label = uniform(f"churn label {seed}", "id") * 100 < F.col("churn_proba")
    scored_users = with_churn_percent(users, orders, events, as_of)
    return scored_users.withColumn("churn", churn_label).select(USERS.columns)


def relabel_landed_users(
    zone: LandingZone,
    orders: DataFrame,
    events: DataFrame,
    as_of: date | None = None,
    seed: int = 0,
    num_files: int | None = None,
) -> None:
    """Overwrite landed users using `label_users`. An interruption leaves the old or new data."""
    zone.replace(
        {USERS: label_users(zone.read(USERS), orders, events, as_of, seed)}, num_files
    )


def _churn_percent() -> Column:
    at_risk = reduce(or_, map(F.expr, RISK_CONDITIONS))
    return F.when(at_risk, AT_RISK_PERCENT).otherwise(BASE_PERCENT)
