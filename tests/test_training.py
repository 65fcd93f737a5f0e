"""Tests that evaluate trained models on held-out users or against a brute-force reference fit."""

import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pytest

from churnworks.layers.derived import Layers
from churnworks.modeling import queries, segments
from churnworks.modeling.classifiers import Classifier
from churnworks.modeling.odds import odds_ratios
from churnworks.plain_sql import load_sql
from churnworks.schemas import FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from churnworks.sources.scratch import materialize
from tests.comparison import assert_same_rows, connect_duckdb
from tests.records import make_features_df


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(
        Layers(spark, medium_dir).features.select("user_id", *FEATURES, LABEL)
    )


@pytest.fixture(scope="module")
def labelled(features):
    return features.dropna(subset=LABEL)


def roc_auc(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def fit_newton_odds_ratios(pdf):
    numeric = pdf[list(NUMERIC_FEATURES)].astype(float)
    standardised = ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    one_hot = pd.get_dummies(pdf[list(TEXT_FEATURES)], prefix_sep="=", dtype=float)
    design_matrix = pd.concat([standardised, one_hot], axis=1).assign(intercept=1.0)
    x = design_matrix.to_numpy()
    y = pdf[LABEL].to_numpy()
    ridge = np.diag(0.01 * len(y) * (design_matrix.columns != "intercept"))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * p * (1 - p) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )
    return dict(zip(design_matrix.columns, np.exp(weights)))


@dataclass(frozen=True)
class StubCandidate:
    """A stub model candidate that simulates training by evaluating one SQL expression."""

    work: str
    family: str = "stub"
    settings: dict = field(default_factory=dict)

    def fit(self, labelled_df):
        labelled_df.selectExpr(self.work).collect()
        return Classifier.from_sql("0.5D")

    def variations(self):
        return []


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"])
def test_odds_ratios_match_reference_fit(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    labelled_pdf = (
        connect_duckdb(data_dir)
        .sql(load_sql("gold_churn_features"))
        .filter("churn IS NOT NULL")
        .df()
    )
    actual = dict(queries.logistic_churn_fit(spark, data_dir).collect())
    assert actual == pytest.approx(fit_newton_odds_ratios(labelled_pdf), rel=1e-7)


@pytest.mark.parametrize("count", [12, 1_100], ids=["few terms", "many terms"])
def test_solver_handles_constant_features_and_perfect_separation(spark, count):
    records = [
        {
            "gender": 1,
            "order_count": n,
            "canal": "AB"[n % 2],
            "country": str(n),
            LABEL: int(n > 7),
        }
        for n in range(count)
    ]
    features_df = make_features_df(spark, *records)
    actual = dict(odds_ratios(features_df).collect())
    assert actual == pytest.approx(
        fit_newton_odds_ratios(features_df.toPandas()), rel=1e-7
    )
    assert odds_ratios(features_df.where("churn = 0")).isEmpty()


def test_segments_beat_quantile_baseline_and_assignments_match_fit(features, warehouse):
    fitted_pdf = (
        segments.fit_segments(features, warehouse)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    features_pdf = (
        features.toPandas()
        .groupby("user_id")[list(segments.CLUSTERING_FEATURES)]
        .first()
    )
    points = np.log1p(features_pdf.fillna(0).clip(lower=0))

    def compute_squared_distances(clusters):
        return ((points - points.groupby(clusters).transform("mean")) ** 2).sum(axis=1)

    assert set(fitted_pdf.segment) == set(range(5))
    assert np.allclose(
        fitted_pdf.distance**2, compute_squared_distances(fitted_pdf.segment)
    )
    amount_quintiles = pd.qcut(
        points.total_amount.rank(method="first"), 5, labels=False
    )
    assert (
        compute_squared_distances(fitted_pdf.segment).sum()
        < compute_squared_distances(amount_quintiles).sum()
    )
    assigned_pdf = (
        segments.assign_segments(features, warehouse).toPandas().set_index("user_id")
    )
    assert (assigned_pdf.segment.sort_index() == fitted_pdf.segment).mean() >= 0.97


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_rare_points_get_own_segment_when_enough_clusters_are_available(
    spark, warehouse, distinct_points
):
    order_counts = [0] * 200 + list(range(distinct_points))
    records = (
        {"user_id": str(n), "order_count": count}
        for n, count in enumerate(order_counts)
    )
    features_df = make_features_df(spark, *records)
    segments_df = (
        segments.fit_segments(features_df, warehouse)
        .select("segment", "distance")
        .distinct()
    )
    assert_same_rows(
        segments_df, [(segment, 0.0) for segment in range(distinct_points)]
    )


def test_lapse_model_auc_is_comparable_to_order_count_baseline(spark, medium_dir):
    snapshots = connect_duckdb(medium_dir).sql(load_sql("point_in_time_features"))
    latest_pdf = snapshots.filter("snapshot_date = '2025-06-01'").df()
    predictions_pdf = queries.next_month_lapse_model(spark, medium_dir).toPandas()
    lapsed = ~latest_pdf.ordered_next_30_days
    assert sorted(zip(predictions_pdf.user_id, predictions_pdf.lapsed)) == sorted(
        zip(latest_pdf.user_id, lapsed)
    )
    baseline_auc = roc_auc(lapsed, -latest_pdf.order_count)
    assert (
        roc_auc(predictions_pdf.lapsed, predictions_pdf.lapse_probability)
        > baseline_auc - 0.03
    )


def test_training_sample_keeps_all_labelled_rows_for_small_dataset(
    spark, medium_dir, labelled
):
    assert_same_rows(queries.training_sample(spark, medium_dir), labelled.collect())
