"""Tests that check reports against hand-calculated results for four synthetic customers."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnworks.analytics import queries
from churnworks.modeling.drift import population_stability_index
from churnworks.modeling.queries import customer_segments
from churnworks.schemas import EVENTS, ORDERS, USERS
from tests.awkward_data import write_dataset
from tests.comparison import assert_same_rows
from tests.records import parse_time, make_features_df, text


def make_records(feed, column_names, rows):
    records = (dict(zip(column_names.split(), row)) for row in rows)
    return [(*map(record.get, feed.columns), parse_time("06-30")) for record in records]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset where Ann and Bob churned and the model flags Ann and Cy for being in France."""
    users = [
        ("ann", "FR", "PHONE", text("01-01"), text("01-11"), True),
        ("bob", "USA", "PHONE", text("01-01"), text("01-31"), True),
        ("cy", "FR", "PHONE", text("01-01"), text("01-21"), False),
        ("dee", "USA", "PHONE", text("02-01"), text("03-13"), False),
    ]
    orders = [
        ("ann", text("01-05 10:10"), 10.0),
        ("bob", text("01-05 09:00"), 20.0),
        ("cy", text("03-05"), 40.0),
        ("dee", text("03-05"), 80.0),
    ]
    events = [(user, text("01-05 10:00"), "view") for user in ("ann", "bob", "cy")]
    events += [(user, text("01-05 10:05"), "click") for user in ("ann", "bob")]
    events += [("dee", text("02-02"), "log")]
    user_columns = "id country canal creation_date last_activity_date churn"
    tables = {
        "raw_users": make_records(USERS, user_columns, users),
        "raw_orders": make_records(ORDERS, "user_id transaction_date amount", orders),
        "raw_events": make_records(EVENTS, "user_id date action", events),
        "model_versions": [(1, parse_time("01-01"), -1000)],
        "model_terms": [(1, 1, "country", "FR", None, None, 2000)],
        "model_aliases": [(1, "Champion", 1, parse_time("01-01"))],
        "campaign_contacts": [
            ("Spring ", "cy", True, parse_time("03-01")),
            ("spring", "dee", True, parse_time("02-03")),
            ("spring", "bob", True, parse_time("01-05 09:00")),
            ("spring", "ann", False, parse_time("03-01")),
            ("spring", "ann", True, parse_time("03-02")),
            ("spring", "nobody", False, parse_time("03-01")),
            ("too young", "ann", True, parse_time("06-02")),
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("shop"), tables)


def test_funnel_requires_steps_in_order(spark, shop):
    assert_same_rows(
        queries.view_click_order_funnel(spark, shop), [(date(2025, 1, 5), 3, 2, 1)]
    )


def test_campaign_impact_uses_first_contacts_and_complete_observation_windows(
    spark, shop
):
    [impact] = queries.campaign_impact(spark, shop).collect()
    assert impact[:6] == (
        "spring",
        3,
        1,
        pytest.approx(1 / 3),
        1.0,
        pytest.approx(2 / 3),
    )


def test_dashboard_aggregates_revenue_at_risk(spark, shop):
    assert_same_rows(
        queries.churn_dashboard(spark, shop).filter("dimension IN ('all', 'country')"),
        [
            ("all", "all", 4, 4, 0.5, 2, 150, 50),
            ("country", "FR", 2, 2, 0.5, 2, 50, 50),
            ("country", "USA", 2, 2, 0.5, 0, 100, 0),
        ],
    )


def test_lift_deciles_rank_customers_by_descending_score(spark, shop):
    high_prob = 1 / (1 + math.exp(-1))
    low_prob = 1 / (1 + math.e)
    assert_same_rows(
        queries.score_lift_deciles(spark, shop),
        [
            (1, 1, 1, high_prob, 1.0, 2.0, 0.5),  # Ann
            (3, 1, 0, high_prob, 0.0, 0.0, 0.5),  # Cy
            (6, 1, 1, low_prob, 1.0, 2.0, 1.0),  # Bob
            (8, 1, 0, low_prob, 0.0, 0.0, 1.0),  # Dee
        ],
    )


def test_survival_curve_removes_censored_customers_from_risk_set(spark, shop):
    expected = [("PHONE", 10, 4, 1, 3 / 4), ("PHONE", 30, 2, 1, 3 / 8)]
    assert_same_rows(queries.time_to_churn_curve(spark, shop), expected)


def test_cohort_retention_counts_orders_and_events_as_activity(spark, shop):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        queries.signup_cohort_retention(spark, shop),
        [
            (january, january, 3, 3, 1.0),
            (january, march, 3, 1, 1 / 3),
            (february, february, 1, 1, 1.0),
            (february, march, 1, 1, 1.0),
        ],
    )


def test_psi_measures_shift_in_category_proportions(spark):
    def make_snapshot(snapshot_date, countries):
        features_df = make_features_df(
            spark, *({"country": country} for country in countries)
        )
        return features_df.withColumn("snapshot_date", F.lit(snapshot_date))

    baseline_date = date(2025, 3, 1)
    current_date = date(2025, 6, 1)
    snapshots_df = make_snapshot(baseline_date, "AABB").union(
        make_snapshot(current_date, "AAAB")
    )
    drifted_df = population_stability_index(
        snapshots_df, baseline_date, current_date
    ).filter("psi > 0")
    assert_same_rows(drifted_df, [("country", 2, math.log(3) / 4)])


def test_four_distinct_customers_form_four_segments(spark, shop):
    segments_df = customer_segments(spark, shop).select("segment", "distance")
    assert_same_rows(segments_df, [(segment, 0.0) for segment in range(4)])
