"""Evaluation metrics for churn models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.numbers import logistic
from churnworks.modeling.formula import Model
from churnworks.modeling.scorecard import POINTS_PER_LOG_ODDS
from churnworks.modeling.scoring import with_scores
from churnworks.operators.frames import create_local_df, union_all
from churnworks.operators.running import with_running_totals
from churnworks.schemas import FEATURES, LABEL
from churnworks.sources.scratch import materialize

CONFUSION_COUNTS = [
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
]

_SCORES_PER_BLOCK = 2**20


def score_metrics(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion counts, ROC AUC, Brier score and log loss for each `group_col` value.

    The labelled rows are first counted by their integer `score`. The exact ROC AUC is then derived
    from a running count of retained customers, without pairing or ranking individual rows.
    """
    score_counts = scored.groupBy(group_col, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("churned"),
        F.count_if(F.col(LABEL) == 0).alias("stayed"),
    )
    score = F.col("score")
    churned = F.col("churned")
    retained = F.col("stayed")
    cumulative_counts = with_running_totals(
        materialize(score_counts),
        keys=[group_col],
        block=F.floor(score / _SCORES_PER_BLOCK),
        order=[score],
        sums={"stayed_below": retained},
    )

    def sum_if(counts: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, counts).otherwise(0))

    def mean_loss(churned_loss: Column, retained_loss: Column) -> Column:
        return F.sum(churned * churned_loss + retained * retained_loss) / F.sum(
            churned + retained
        )

    log_odds = score / POINTS_PER_LOG_ODDS
    mann_whitney_u = F.sum(churned * (F.col("stayed_below") + retained / 2))
    return cumulative_counts.groupBy(group_col).agg(
        sum_if(churned, score >= 0).alias("true_positives"),
        sum_if(retained, score >= 0).alias("false_positives"),
        sum_if(retained, score < 0).alias("true_negatives"),
        sum_if(churned, score < 0).alias("false_negatives"),
        F.try_divide(
            mann_whitney_u, F.sum(churned).cast("double") * F.sum(retained)
        ).alias("roc_auc"),
        mean_loss(logistic(-log_odds) ** 2, logistic(log_odds) ** 2).alias(
            "brier_score"
        ),
        mean_loss(F.log1p(F.exp(-log_odds)), F.log1p(F.exp(log_odds))).alias(
            "log_loss"
        ),
    )


def probability_to_score(probability: Column) -> Column:
    """Convert a probability to scorecard points so `score_metrics` can evaluate any classifier."""
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.floor(F.log(clipped / (1 - clipped)) * POINTS_PER_LOG_ODDS)


def compare_versions(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Evaluate each registered model on the labelled feature rows."""
    labelled = materialize(
        features.filter(F.col(LABEL).isNotNull()).select(*FEATURES, LABEL)
    )
    # Scoring all models in one projection would generate code too large for the JVM to compile.
    scored = union_all(with_scores(labelled, model) for model in models or [None])
    versions = [(model.version,) for model in models]
    return (
        create_local_df(features.sparkSession, versions, "model_version bigint")
        .join(score_metrics(scored, "model_version"), "model_version", "left")
        .select("model_version", *CONFUSION_COUNTS, "roc_auc", "brier_score")
        .fillna(0, CONFUSION_COUNTS)
    )


def track_lapses(
    snapshots: DataFrame, models: Mapping[date, Model | None]
) -> DataFrame:
    """Compute observed lapse counts and rates per snapshot, split by its model's prediction."""
    prediction = F.lit(None).cast(
        "struct<churn_prediction: int, model_version: bigint>"
    )
    for model in set(models.values()) - {None}:
        days = [day for day in models if models[day] == model]
        model_output = F.struct(
            (F.expr(model.score_sql()) >= 0).cast("int").alias("churn_prediction"),
            F.lit(model.version).cast("bigint").alias("model_version"),
        )
        prediction = F.when(F.col("snapshot_date").isin(days), model_output).otherwise(
            prediction
        )
    lapsed = ~F.col("ordered_next_30_days")
    return (
        snapshots.filter(
            F.col("snapshot_date").isin([day for day in models if models[day]])
        )
        .withColumn("verdict", prediction)
        .groupBy("snapshot_date", "verdict.churn_prediction", "verdict.model_version")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(lapsed).alias("lapsed_users"),
            F.avg(lapsed.cast("int")).alias("lapse_rate"),
        )
    )
