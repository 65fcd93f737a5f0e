"""Tests for the model registry: scoring, versioning, aliases and promotion."""

import random
from dataclasses import replace

import pytest

from churnworks.layers.derived import Layers
from churnworks.modeling import lifecycle, queries
from churnworks.modeling.classifiers import Forest
from churnworks.modeling.formula import Formula
from churnworks.modeling.registry import (
    CHALLENGER,
    CHAMPION,
    StoredRegistry,
    TrainingMetadata,
)
from churnworks.modeling.scorecard import Scorecard, Term
from churnworks.modeling.scoring import register_sql_function, sql_call, with_scores
from churnworks.schemas import FEATURES, NUMERIC_FEATURES
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.records import SimulatedInterrupt, parse_time, make_features_df

INACTIVITY_SCORECARD = Scorecard(
    base_points=-100,
    terms=(
        Term("days_last_event", 100, lower_bound=30.0, upper_bound=90.0),
        Term("country", -7, category="FR"),
    ),
)


def test_term_bounds_are_half_open_and_exclude_nulls(spark):
    inactive_days = [29, 30, 90, None]
    features_df = make_features_df(
        spark, *({"days_last_event": n} for n in inactive_days), {"country": "FR"}
    )
    scores = [
        row.score for row in with_scores(features_df, INACTIVITY_SCORECARD).collect()
    ]
    assert scores == [-100, 0, -100, -100, -107]

    register_sql_function(spark, INACTIVITY_SCORECARD, "is_idle")
    predictions_df = features_df.selectExpr(
        f"is_idle(struct(user_id, {', '.join(FEATURES)}))"
    )
    assert [row[0] for row in predictions_df.collect()] == [0.0, 1.0, 0.0, 0.0, 0.0]


def test_scorecard_supports_thousands_of_terms(spark):
    terms = tuple(
        Term("order_count", 2**30, lower_bound=float(n)) for n in range(2_000)
    )
    scored_df = with_scores(
        make_features_df(spark, {"order_count": 9}), Scorecard(0, terms)
    )
    assert scored_df.first().score == 10 * 2**30


def test_better_challenger_is_promoted_once_and_can_be_rolled_back(spark, folder):
    features_df = make_features_df(
        spark, {"days_last_event": 40, "churn": 1}, {"churn": 0}
    )
    registry = StoredRegistry(folder)
    assert registry.register(Scorecard(-1), CHAMPION, parse_time("01-01")) == 1
    assert registry.register(Scorecard(1), CHALLENGER, parse_time("02-01")) == 2
    assert not lifecycle.promote_challenger(registry, features_df)

    registry.register(INACTIVITY_SCORECARD, CHALLENGER, parse_time("03-01"))
    assert lifecycle.promote_challenger(registry, features_df, parse_time("04-01"))
    assert not lifecycle.promote_challenger(registry, features_df, parse_time("04-02"))
    champion = StoredRegistry(folder).read().load(CHAMPION)
    assert (
        tuple(replace(term, term_id=None) for term in champion.terms)
        == INACTIVITY_SCORECARD.terms
    )
    assert registry.read().load(CHAMPION, parse_time("03-31")).version == 1

    registry.set_alias(CHAMPION, 1)
    assert registry.read().load(CHAMPION) == Scorecard(-1, version=1)
    with pytest.raises(LookupError):
        registry.set_alias(CHAMPION, 9)


def test_retraining_retry_adds_one_version_and_replaces_worse_champion(
    spark, folder, medium_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise SimulatedInterrupt

    registry = StoredRegistry(folder)
    registry.register(Scorecard(base_points=1), CHAMPION)
    features_df = materialize(Layers(spark, medium_dir).features)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(lifecycle, "promote_challenger", raise_interrupt)
        lifecycle.train_and_evaluate_challenger(registry, features_df, "monday")
    assert lifecycle.train_and_evaluate_challenger(registry, features_df, "monday") == (
        2,
        True,
    )
    assert registry.read().versions.count() == 2
    scores_df = with_scores(features_df, registry.read().load(CHAMPION)).select("score")
    assert scores_df.distinct().count() > 20


def test_champion_trained_on_holdout_is_evaluated_with_proxy_model(spark, folder):
    features_df = make_features_df(spark, {"days_last_event": 40, "churn": 1})
    registry = StoredRegistry(folder)
    registry.register(
        Scorecard(1), CHAMPION, training=TrainingMetadata(stand_in="0.1D")
    )
    registry.register(INACTIVITY_SCORECARD, CHALLENGER)
    assert lifecycle.promote_challenger(registry, features_df)


def test_champion_without_labels_predicts_no_churn_and_is_replaced_when_labels_arrive(
    spark, folder
):
    registry = StoredRegistry(folder)
    unlabelled_df = make_features_df(spark, {"user_id": "u"})
    champion, _ = lifecycle.load_or_train_champion(registry, unlabelled_df)
    assert with_scores(unlabelled_df, champion).first().churn_prediction == 0.0
    assert lifecycle.load_or_train_champion(registry, unlabelled_df) == (
        champion,
        False,
    )
    labelled_df = make_features_df(spark, {"user_id": "u", "churn": 1})
    champion, was_trained = lifecycle.load_or_train_champion(registry, labelled_df)
    assert was_trained and champion.version == 2


def test_retraining_appends_to_existing_alias_log(spark, awkward_dir):
    alias_log = (
        queries.retrain_challenger(spark, awkward_dir).orderBy("change_id").collect()
    )
    assert [row.change_id for row in alias_log[:7]] == [1, 2, 3, 4, 7, 9, 10]
    assert alias_log[6][1:] == (CHALLENGER, 6, parse_time("07-01"), True)


def test_interrupted_registration_does_not_duplicate_version(
    spark, folder, monkeypatch
):
    def raise_interrupt(*_):
        raise SimulatedInterrupt

    features_df = make_features_df(spark, {"user_id": "u", "churn": 1})
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Folder, "create_marker", raise_interrupt)
        lifecycle.load_or_train_champion(StoredRegistry(folder), features_df)
    champion, was_trained = lifecycle.load_or_train_champion(
        StoredRegistry(folder), features_df
    )
    assert was_trained and champion.version == 1 and champion.base_points > 0
    assert lifecycle.load_or_train_champion(StoredRegistry(folder), features_df) == (
        champion,
        False,
    )
