"""Entry points that run the modeling jobs against a dataset directory."""

from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.layers.derived import Layers
from churnworks.layers.gold import build_feature_table
from churnworks.modeling import drift, evaluation, lapse, lifecycle, scoring, segments
from churnworks.modeling.classifiers import build_constant_classifier
from churnworks.modeling.odds import odds_ratios
from churnworks.modeling.registry import CHAMPION, Registry, StoredRegistry
from churnworks.operators.sampling import sample_rows
from churnworks.schemas import FEATURES, LABEL
from churnworks.session import run_concurrently
from churnworks.sources.scratch import materialize, scratch_folder
from churnworks.sources.warehouse import ScratchWarehouse


def gold_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the Champion's SQL function and write the predictions table."""
    layers = Layers(spark, data_dir)
    warehouse = ScratchWarehouse(spark)
    build_feature_table(warehouse, *layers.silver_tables, layers.as_of)
    return scoring.publish_predictions(warehouse, Registry.of(layers).load(CHAMPION))


def current_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn score and probability, based on their latest record."""
    layers = Layers(spark, data_dir)
    return scoring.with_scores(
        layers.current_features, Registry.of(layers).load(CHAMPION)
    ).select(
        "user_id",
        "model_version",
        "score",
        "churn_probability",
        "churn_prediction",
        LABEL,
    )


def churn_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three Champion terms that raise each predicted churner's score the most."""
    layers = Layers(spark, data_dir)
    return scoring.top_reasons(
        layers.current_features, Registry.of(layers).load(CHAMPION)
    )


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, ROC AUC and Brier score for every registered model."""
    layers = Layers(spark, data_dir)
    return evaluation.compare_versions(layers.features, Registry.of(layers).load_all())


def promote_challenger(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the idempotent promotion job on a copy of the registry and return its alias log."""
    layers = Layers(spark, data_dir)
    registry = StoredRegistry(scratch_folder(spark, "registry"))
    registry.import_from(Registry.of(layers))
    features = layers.features
    run_time = datetime.combine(layers.as_of, time.min)
    for _ in range(runs):
        lifecycle.promote_challenger(registry, features, run_time)
    return registry.read().alias_log()


def retrain_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a new Challenger on a copy of the registry and return its alias log."""
    layers = Layers(spark, data_dir)
    registry = StoredRegistry(scratch_folder(spark, "registry"))
    registry.import_from(Registry.of(layers))
    features = materialize(layers.features.select("user_id", *FEATURES, LABEL))
    run_time = datetime.combine(layers.as_of, time.min)
    lifecycle.train_and_evaluate_challenger(
        registry, features, layers.as_of.isoformat(), run_time
    )
    return registry.read().alias_log()


def next_month_churn_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether the customers flagged by each month's Champion stopped ordering."""
    layers = Layers(spark, data_dir)
    registry = Registry.of(layers)
    days = layers.snapshot_days
    models = run_concurrently(spark, lambda day: registry.load(CHAMPION, day), days)
    return evaluation.track_lapses(layers.snapshots(*days), dict(zip(days, models)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift (PSI) over the three months up to the latest snapshot."""
    layers = Layers(spark, data_dir)
    baseline = layers.snapshot_days[-4]
    current = layers.snapshot_days[-1]
    return drift.population_stability_index(
        layers.snapshots(baseline, current), baseline, current
    )


def training_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Sample labelled feature rows reproducibly, excluding names, contact data and timestamps."""
    labelled = Layers(spark, data_dir).features.filter(F.col(LABEL).isNotNull())
    return sample_rows(labelled.select("user_id", *FEATURES, LABEL), size, seed)


def logistic_churn_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression for churn and return each input's odds ratio."""
    return odds_ratios(Layers(spark, data_dir).features)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five behaviour segments, with the distance to its centroid."""
    return segments.fit_segments(
        Layers(spark, data_dir).features, ScratchWarehouse(spark)
    )


def next_month_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of not ordering within 30 days of the latest snapshot."""
    layers = Layers(spark, data_dir)
    return lapse.predict_lapses(
        layers.snapshots(*layers.snapshot_days), layers.snapshot_days[-1]
    )
