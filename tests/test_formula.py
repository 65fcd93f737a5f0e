"""Tests for compiling decision trees to SQL, using synthetic tree debug strings."""

from churnworks.modeling.formula import Formula, ModelInputs
from churnworks.schemas import NUMERIC_FEATURES
from tests.comparison import assert_same_rows
from tests.records import make_features_df

INPUTS = ModelInputs([("country", "FR"), ("country", "it's")])
TREE_DEBUG_STRING = f"""
If (feature 0 <= 1.2345)
 Predict: 1.0
Else (feature 0 > 1.2345)
 If (feature {len(INPUTS.numbers()) + 1} <= 0.5)
  Predict: 2.0
 Else (feature {len(INPUTS.numbers()) + 1} > 0.5)
  Predict: 4.0
"""


def compute_scores(spark, ensemble_sql):
    records = [
        {"user_id": "missing"},
        {"user_id": "low", NUMERIC_FEATURES[0]: 2, "country": "it's"},
        {"user_id": "high", NUMERIC_FEATURES[0]: 3},
        {"user_id": "flagged", NUMERIC_FEATURES[0]: 3, "country": "it's"},
    ]
    return make_features_df(spark, *records).selectExpr(
        "user_id", Formula(ensemble_sql).probability_sql()
    )


def test_split_shared_across_trees_is_evaluated_once(spark):
    ensemble_sql = INPUTS.trees_sql(
        [TREE_DEBUG_STRING] * 20 + ["Predict: 3.0"], [0.5] * 20 + [1.0], depth=2
    )
    assert ensemble_sql.count("1.2345") == 1
    expected = [("missing", 13.0), ("low", 13.0), ("high", 23.0), ("flagged", 43.0)]
    assert_same_rows(compute_scores(spark, ensemble_sql), expected)


def test_leaf_only_trees_return_constant_score(spark):
    ensemble_sql = INPUTS.trees_sql(["Predict: 0.25"] * 2, [1.0] * 2, depth=3)
    assert {score for _, score in compute_scores(spark, ensemble_sql).collect()} == {
        0.5
    }
