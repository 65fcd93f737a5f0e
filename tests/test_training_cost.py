"""Tests that training and scoring avoid redundant computation, using synthetic customers."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from churnworks.modeling.classifiers import Forest
from churnworks.modeling.formula import Formula
from churnworks.modeling.lifecycle import promote_challenger
from churnworks.modeling.registry import CHALLENGER, CHAMPION, StoredRegistry
from churnworks.schemas import LABEL
from tests.records import make_features_df


@pytest.fixture(scope="module")
def customers(spark):
    records = [
        {
            "user_id": str(n),
            "order_count": n % 7,
            "days_last_event": n,
            "country": ["FR", "USA", None][n % 3],
            LABEL: int(n > 150 or n % 7 == 0),
        }
        for n in range(240)
    ]
    return make_features_df(spark, *records)


def test_forest_caches_node_ids_without_changing_trees(customers):
    *preprocessing_stages, cached_model = (
        Forest(trees=3, depth=4).fit(customers).stages.stages
    )
    assert cached_model.getCacheNodeIds()
    uncached_model = RandomForestRegressor(
        labelCol=LABEL, numTrees=3, maxDepth=4, minInstancesPerNode=5, seed=1
    ).fit(PipelineModel(preprocessing_stages).transform(customers))
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


def test_challenger_evaluation_scores_each_row_once_per_model(
    customers, folder, monkeypatch
):
    registry = StoredRegistry(folder / "models")
    plans = []
    original_first = type(customers).first

    def capture_plan_and_get_first(df):
        with redirect_stdout(StringIO()) as explain_output:
            df.explain("cost")
        plans.append(explain_output.getvalue().partition("== Physical Plan ==")[0])
        return original_first(df)

    registry.register(Formula("if(features.order_count > 3, 0.987654D, 0D)"), CHAMPION)
    registry.register(
        Formula("if(features.days_last_event > 150, 0.876543D, 0D)"), CHALLENGER
    )
    monkeypatch.setattr(type(customers), "first", capture_plan_and_get_first)
    assert promote_challenger(registry, customers)
    assert ["".join(plans).count(literal) for literal in ("0.987654", "0.876543")] == [
        1,
        1,
    ]
