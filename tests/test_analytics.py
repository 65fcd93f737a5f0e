"""Test the analytics reports that compute estimates or solve systems of equations."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from churnworks.analytics import campaigns, queries
from churnworks.operators.frames import create_local_df
from churnworks.plain_sql import load_sql
from churnworks.schemas import NUMERIC_FEATURES
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_user_ids_by_period(data_dir, query_name, period_expr):
    """Return the user_id of each query row, grouped by the date `period_expr` evaluates to."""
    rows = (
        connect_duckdb(data_dir)
        .sql(load_sql(query_name))
        .select(f"{period_expr}::DATE AS period, user_id")
    )
    users_by_period = defaultdict(list)
    for period, user_id in rows.filter(
        "period IS NOT NULL AND user_id IS NOT NULL"
    ).fetchall():
        users_by_period[period].append(user_id)
    return dict(users_by_period)


def test_session_estimates(spark, data_dir):
    counts_sql = "SELECT user_id, count(*), count(DISTINCT session_id) FROM raw_events GROUP BY 1"
    exact_counts = (
        connect_duckdb(data_dir)
        .sql(counts_sql)
        .filter("user_id IS NOT NULL")
        .fetchall()
    )
    expected = [
        (user_id, n_events, pytest.approx(n, rel=0.05, abs=0.5))
        for user_id, n_events, n in exact_counts
    ]
    assert sorted(queries.approx_session_counts(spark, data_dir).collect()) == sorted(
        expected
    )


def test_active_user_estimates(spark, data_dir):
    users_by_day = get_user_ids_by_period(data_dir, "timed_events", "event_time")

    def count_active_users(last_day, window_days):
        days = [day for day in users_by_day if 0 <= (last_day - day).days < window_days]
        return pytest.approx(
            len(set().union(*map(users_by_day.get, days))), rel=0.05, abs=1
        )

    expected = [
        (day, len(users_by_day[day]), *(count_active_users(day, n) for n in (1, 7, 30)))
        for day in users_by_day
    ]
    assert sorted(queries.approx_active_users(spark, data_dir).collect()) == sorted(
        expected
    )


def test_buyer_turnover_estimates(spark, data_dir):
    buyers = get_user_ids_by_period(
        data_dir, "silver_orders", "date_trunc('month', creation_date)"
    )
    expected = []
    for month, order_user_ids in buyers.items():
        current = set(order_user_ids)
        previous = set().union(
            *(buyers[other] for other in buyers if 0 < (month - other).days <= 31)
        )
        counts = [
            len(current & previous),
            len(previous - current),
            len(current - previous),
        ]
        tolerance = 0.05 * len(current | previous)
        expected.append(
            (
                month,
                len(order_user_ids),
                *(pytest.approx(count, abs=tolerance) for count in counts),
            )
        )
    assert sorted(
        queries.approx_monthly_lost_buyers(spark, data_dir).collect()
    ) == sorted(expected)


def test_feature_percentiles_are_within_rank_tolerance(spark, data_dir):
    features = connect_duckdb(data_dir).sql(load_sql("gold_churn_features")).df()
    labels = features.churn.fillna(-1)
    actual = (
        queries.approx_feature_quantiles(spark, data_dir)
        .fillna({"churn": -1})
        .collect()
    )
    assert len(actual) == len(NUMERIC_FEATURES) * labels.nunique() * 5
    for row in actual:
        column = features[row.feature][labels == row.churn]
        values = column.dropna()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(column) - len(values),
        )
        assert row.estimate in set(values)
        assert (values < row.estimate).sum() <= len(values) * (row.pct + 0.5) / 100 + 1
        assert (values <= row.estimate).sum() >= len(values) * (row.pct - 0.5) / 100 - 1


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_order_probabilities_solve_page_transition_equations(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(load_sql("page_moves")).df()
    event_counts = transitions.groupby("page").size()
    transition_counts = pd.crosstab(transitions.page, transitions.next_page)
    transition_counts = transition_counts.reindex(
        index=event_counts.index, columns=event_counts.index, fill_value=0
    )
    order_counts = (
        (transitions.next_page.isna() & transitions.order_follows)
        .groupby(transitions.page)
        .sum()
    )
    probabilities = np.linalg.solve(
        np.diag(event_counts) - transition_counts.to_numpy(), order_counts.to_numpy()
    )
    expected = zip(event_counts.index, event_counts.tolist(), probabilities.tolist())
    assert_same_rows(queries.page_order_probability(spark, data_dir), expected)


def test_campaign_effect_matches_published_confidence_interval(spark):
    # Newcombe (1998) gives an interval of 0.0524 to 0.3339 for 56/70 vs. 48/80.
    members = [(f"h{n}", False, n < 56) for n in range(70)]
    members += [(f"c{n}", True, n < 48) for n in range(80)]
    members_df = create_local_df(
        spark,
        [("email", *member) for member in members] + [("phone", "p", True, True)],
        "campaign string, user_id string, contacted boolean, lapsed boolean",
    )
    impact_df = campaigns.measure_impact(
        members_df.drop("lapsed"), members_df.select("user_id", "lapsed")
    )
    email, phone = impact_df.orderBy("campaign").collect()
    assert email[1:] == pytest.approx(
        (80, 70, 0.6, 0.8, 0.2, 0.0524, 0.3339, 16), abs=1e-4
    )
    assert phone.lapse_reduction is None and phone.reduction_low is None


def test_recovers_known_effect_from_contact_log(spark):
    """The order rate is 30% at baseline and 50% for customers the `helpful` campaign contacts."""
    log_df = spark.range(8_000).selectExpr(
        "if(id < 4000, 'helpful', 'idle') AS campaign",
        "string(id) AS user_id",
        "id % 4000 < 2000 AS contacted",
        "TIMESTAMP_NTZ '2025-03-01' AS sent_at",
    )
    buyers_df = log_df.where(
        "user_id % 10 < if(contacted AND campaign = 'helpful', 5, 3)"
    )
    orders_df = buyers_df.selectExpr(
        "user_id", "sent_at + INTERVAL 10 DAYS AS creation_date"
    )
    impact_df = campaigns.measure_impact_from_log(
        log_df, log_df.select("user_id"), orders_df, date(2025, 7, 1)
    )
    for row, effect in zip(
        impact_df.orderBy("campaign").collect(), [0.2, 0.0], strict=True
    ):
        assert row.lapse_reduction == pytest.approx(effect)
        assert (
            effect - 0.04
            < row.reduction_low
            < effect
            < row.reduction_high
            < effect + 0.04
        )


def test_holdout_groups_are_independent_across_campaigns(spark):
    def get_holdout_ids(campaign):
        targets_df = spark.range(5_000).selectExpr("string(id) AS user_id")
        assignments = campaigns.assign_holdout(targets_df, campaign, 0.2).collect()
        return {row.user_id for row in assignments if not row.contacted}

    email = get_holdout_ids("email")
    phone = get_holdout_ids("phone")
    assert (len(email), len(phone), len(email & phone)) == pytest.approx(
        (1000, 1000, 200), abs=90
    )
