"""Dashboard metrics. Inputs have one row per customer (see `modeling.scoring.with_scores`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.numbers import integer_divide
from churnworks.operators.running import with_global_rank

DIMENSIONS = ("country", "canal", "platform", "gender", "age_group")


def summarize_churn_by_segment(
    scored: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate actual churn, predicted churn and revenue at risk, overall and by segment."""
    measures = ["churn", "churn_prediction", "total_amount"]
    dimension_cols = [F.col(name).cast("string") for name in dimensions]
    unpivoted = scored.select(
        *measures, *dimension_cols, F.lit("all").alias("all")
    ).unpivot(measures, None, "dimension", "segment")
    is_predicted_churner = F.col("churn_prediction") == 1.0
    return unpivoted.groupBy("dimension", "segment").agg(
        F.count("*").alias("user_count"),
        F.count("churn").alias("labelled_users"),
        F.avg("churn").alias("churn_rate"),
        F.count_if(is_predicted_churner).alias("predicted_churners"),
        F.zeroifnull(F.sum("total_amount")).alias("total_amount"),
        F.zeroifnull(F.sum(F.when(is_predicted_churner, F.col("total_amount")))).alias(
            "amount_at_risk"
        ),
    )


def compute_lift_by_decile(scored: DataFrame) -> DataFrame:
    """Compute churn, calibration and lift for labelled customers by score decile (1 is highest)."""
    scores = scored.select("user_id", "score", "churn_probability", "churn")
    ranked = with_global_rank(
        scores.dropna(subset="churn"), [F.desc("score"), "user_id"]
    )
    decile = integer_divide(10 * (F.col("rank") - 1), F.col("rank_count")) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("user_count"),
        F.sum("churn").alias("churners"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg("churn").alias("churn_rate"),
    )
    global_window = Window.partitionBy()
    total_churners = F.sum("churners").over(global_window)
    overall_rate = total_churners / F.sum("user_count").over(global_window)
    cumulative_churners = F.sum("churners").over(global_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": F.try_divide("churn_rate", overall_rate),
            "captured_share": F.try_divide(cumulative_churners, total_churners),
        }
    )
