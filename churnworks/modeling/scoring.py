"""Score feature rows with a registered model, from Python or SQL.

Pass None as the model when the registry has none available; the result is an empty DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.functions.numbers import logistic
from churnworks.functions.sql_text import sql_name
from churnworks.layers.gold import FEATURE_TABLE
from churnworks.modeling.formula import Formula, Model
from churnworks.modeling.scorecard import POINTS_PER_LOG_ODDS, Scorecard
from churnworks.schemas import FEATURE_TYPES
from churnworks.sources.warehouse import Warehouse

PREDICTION_TABLE = "gold_churn_predictions"
SQL_FUNCTION = "will_churn"

_INPUT_TYPES = {"user_id": "string", **FEATURE_TYPES}
_EMPTY_MODEL = Scorecard(base_points=0)


def with_scores(features: DataFrame, model: Model | None) -> DataFrame:
    """Add model_version, score, churn_probability and churn_prediction (1.0 or 0.0)."""
    if model is None:
        return with_scores(features.filter(F.lit(False)), _EMPTY_MODEL)
    scored = features.withColumns(
        {
            "model_version": F.lit(model.version).cast("bigint"),
            "score": F.expr(model.score_sql()),
        }
    )
    probability = logistic(F.col("score") / POINTS_PER_LOG_ODDS)
    if isinstance(model, Formula):
        probability = F.expr(model.probability_sql())
    prediction = (F.col("score") >= 0).cast("double")
    return scored.withColumns(
        {"churn_probability": probability, "churn_prediction": prediction}
    )


def register_sql_function(
    spark: SparkSession, model: Model, name: str = SQL_FUNCTION
) -> None:
    """Register two session-scoped SQL functions that take `struct(user_id, <features>)`.

    `name` returns the prediction (1.0 or 0.0); `<name>_probability` returns the churn probability.
    """
    struct_fields = ", ".join(
        f"{field}: {sql_type}" for field, sql_type in _INPUT_TYPES.items()
    )
    function_bodies = {
        name: f"CAST({model.score_sql('customer.')} >= 0 AS DOUBLE)",
        f"{name}_probability": model.probability_sql("customer."),
    }
    for function_name, body in function_bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {sql_name(function_name)}(customer STRUCT<{struct_fields}>) "
            f"RETURNS DOUBLE RETURN {body}"
        )


def sql_call(function_name: str) -> Column:
    """Build an expression that calls a `register_sql_function` function on a feature row."""
    return F.expr(f"{sql_name(function_name)}(struct({', '.join(_INPUT_TYPES)}))")


def publish_predictions(warehouse: Warehouse, model: Model | None) -> DataFrame:
    """Score the feature table with the SQL function and overwrite the predictions table."""
    register_sql_function(warehouse.spark, model or _EMPTY_MODEL)
    features = warehouse.table(FEATURE_TABLE).filter(F.lit(model is not None))
    prediction = sql_call(SQL_FUNCTION).alias("churn_prediction")
    return warehouse.replace_table(PREDICTION_TABLE, features.select(prediction, "*"))


def top_reasons(features: DataFrame, model: Model | None, top_n: int = 3) -> DataFrame:
    """Return the `top_n` matching terms that raise each predicted churner's score the most.

    Only scorecards have terms, so the result is empty for other model types.
    """
    positive_terms = [term for term in (model or _EMPTY_MODEL).terms if term.points > 0]
    positive_terms.sort(key=lambda term: (-term.points, term.term_id))
    matches = ", ".join(
        f"if({term.match_sql()}, {i}, NULL)" for i, term in enumerate(positive_terms)
    )
    top_indices = F.slice(
        F.array_compact(F.expr(f"array({matches})").cast("array<int>")), 1, top_n
    )

    churners = with_scores(features, model).filter(F.col("churn_prediction") == 1.0)
    reasons = churners.select(
        "user_id", "score", F.posexplode(top_indices).alias("place", "at")
    )
    term_cols = [
        F.get(F.lit([getattr(term, name) for term in positive_terms]), "at")
        .cast(sql_type)
        .alias(name)
        for name, sql_type in [
            ("term_id", "bigint"),
            ("feature", "string"),
            ("points", "int"),
        ]
    ]
    return reasons.select(
        "user_id", (F.col("place") + 1).alias("reason_rank"), *term_cols, "score"
    )
