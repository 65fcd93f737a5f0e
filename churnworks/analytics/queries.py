"""Built-in analytics queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.analytics import (
    accounts,
    activity,
    campaigns,
    dashboard,
    estimates,
    orders,
    pages,
    retention,
)
from churnworks.functions.urls import replace_url_host
from churnworks.layers.derived import Layers
from churnworks.modeling.registry import CHAMPION, Registry
from churnworks.modeling.scoring import with_scores
from churnworks.sources.warehouse import ScratchWarehouse


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reported session's start/end times, views, clicks and entry/exit URLs."""
    return activity.summarize_sessions(Layers(spark, data_dir).silver_events)


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sign-ups, events and orders into a sequentially numbered timeline per customer."""
    return activity.customer_timeline(*Layers(spark, data_dir).silver_tables)


def activity_before_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's site activity in the preceding hour and week."""
    layers = Layers(spark, data_dir)
    return activity.activity_before_orders(layers.silver_orders, layers.silver_events)


def view_click_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day at each sequential funnel stage: view, click, order."""
    layers = Layers(spark, data_dir)
    return activity.compute_daily_funnel(layers.silver_orders, layers.silver_events)


def url_rehost(
    spark: SparkSession, data_dir: str, site: str = "https://store.example/"
) -> DataFrame:
    """Replace the scheme and host of every event URL with the given site address."""
    events = Layers(spark, data_dir).silver_events
    return events.select(
        "event_id", "url", replace_url_host(F.col("url"), site).alias("new_url")
    )


def order_unit_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per item, with its unit price."""
    return orders.explode_order_units(Layers(spark, data_dir).silver_orders)


def orders_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of orders per customer with 30 equal-width bins."""
    layers = Layers(spark, data_dir)
    return orders.orders_per_user_histogram(layers.silver_users, layers.silver_orders)


def rolling_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day spend, lifetime spend and order recency per customer and order date."""
    return orders.compute_rolling_spend(Layers(spark, data_dir).silver_orders)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly sign-up cohort by activity month."""
    return retention.compute_cohort_retention(*Layers(spark, data_dir).silver_tables)


def time_to_churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer survival curve for each sales channel, by tenure in days."""
    return retention.compute_survival_by_channel(Layers(spark, data_dir).current_users)


def page_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of each page's visitors."""
    layers = Layers(spark, data_dir)
    return pages.page_churn_rates(layers.current_users, layers.silver_events)


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session on each page ends in an order."""
    layers = Layers(spark, data_dir)
    return pages.compute_page_order_probability(
        layers.silver_orders, layers.silver_events
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or address, directly or transitively."""
    return accounts.link_accounts(Layers(spark, data_dir).users)


def approx_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's session count in bounded memory."""
    return estimates.estimate_sessions(Layers(spark, data_dir).silver_events)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day from stored daily sketches."""
    daily_sketches = estimates.build_daily_user_sketches(
        Layers(spark, data_dir).silver_events
    )
    stored_sketches = ScratchWarehouse(spark).replace_table(
        "daily_user_sketches", daily_sketches
    )
    return estimates.estimate_active_users(stored_sketches)


def approx_monthly_lost_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers retained, lost and gained month over month."""
    return estimates.estimate_monthly_buyer_turnover(
        Layers(spark, data_dir).silver_orders
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric feature by churn label."""
    return estimates.estimate_feature_percentiles(Layers(spark, data_dir).features)


def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual churn, predicted churn and revenue at risk, overall and by segment."""
    return dashboard.summarize_churn_by_segment(_score_customers(spark, data_dir))


def score_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, cumulative gains and calibration by score decile."""
    return dashboard.compute_lift_by_decile(_score_customers(spark, data_dir))


def email_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers who have an email by churn score and return the top 10%."""
    return campaigns.select_email_targets(_score_customers(spark, data_dir))


def phone_campaign_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 predicted churners in each country, ranked by total spend."""
    return campaigns.build_phone_call_list(_score_customers(spark, data_dir))


def campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reduction in 30-day lapse rate for each campaign in the contact log."""
    layers = Layers(spark, data_dir)
    silver_tables = layers.silver_users, layers.silver_orders
    return campaigns.measure_impact_from_log(
        layers.campaign_contacts, *silver_tables, layers.as_of
    )


def _score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return with_scores(layers.current_features, Registry.of(layers).load(CHAMPION))
