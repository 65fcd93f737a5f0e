"""Churn classifier families, all trained with `pyspark.ml`.

Text features are one-hot encoded using every value in the training data, and every model is
trained to convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import Any, Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.draws import uniform
from churnworks.modeling.formula import Formula, ModelInputs, Model
from churnworks.modeling.scorecard import POINTS_PER_LOG_ODDS, Scorecard, Term
from churnworks.schemas import LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from churnworks.sources.folders import Folder

# Reaching this many iterations is treated as a failure to converge.
_MAX_ITERATIONS = 2_000
# Fraction of customers held out for early stopping in gradient boosting.
_VALIDATION_FRACTION = 0.2
# A forest takes about one pass per tree level, so only a very large one needs lineage truncation.
_CHECKPOINT_INTERVAL = 30
# Score magnitude at which the probability saturates to exactly 0 or 1.
_SATURATION_POINTS = 1_000 * POINTS_PER_LOG_ODDS


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature pipeline."""

    stages: PipelineModel
    export: Callable[[], Model] | None = None

    @cached_property
    def stored(self) -> Model | None:
        """The registry export. Lazy because forests take seconds and most trials never need it."""
        return self.export() if self.export else None

    @classmethod
    def from_sql(cls, probability_sql: str) -> Classifier:
        statement = f"SELECT *, {probability_sql} AS churn_probability FROM __THIS__"
        return cls(PipelineModel([SQLTransformer(statement=statement)]))

    @classmethod
    def of(cls, model: Model) -> Classifier:
        return replace(cls.from_sql(model.probability_sql()), export=lambda: model)

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        return cls(PipelineModel.load(folder.path))

    def save(self, folder: Folder) -> None:
        """Save the pipeline in `pyspark.ml` format. The folder must not already exist."""
        self.stages.save(folder.path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `churn_probability`, including for rows with null features or unseen categories."""
        predictions = self.stages.transform(df)
        if "churn_probability" not in predictions.columns:
            predictions = predictions.withColumn(
                "churn_probability", vector_to_array("probability")[1]
            )
        return predictions.select(*df.columns, "churn_probability")


class Candidate(Protocol):
    """A model family and its hyperparameters. Training data must contain both classes."""

    family: str
    settings: Mapping[str, Any]

    def fit(self, train_df: DataFrame) -> Classifier: ...

    def variations(self) -> Iterable[Candidate]:
        """Return neighbouring hyperparameter settings to try if this is the best candidate."""


class _SettingsMixin:
    @property
    def settings(self) -> Mapping[str, Any]:
        return vars(self)


@dataclass(frozen=True)
class Logistic(_SettingsMixin):
    """Ridge logistic regression."""

    penalty: float
    family = "logistic_regression"

    def fit(self, train_df: DataFrame) -> Classifier:
        inputs = _infer_inputs(train_df)
        feature_pipeline = _build_feature_pipeline(inputs.numbers(), inputs)
        model = _fit_logistic(feature_pipeline.transform(train_df), self.penalty)
        log_odds = inputs.linear_sql(
            model.intercept, model.coefficients.toArray().tolist()
        )
        return _build_classifier(
            feature_pipeline, model, lambda: f"1 / (1 + exp(-({log_odds})))"
        )

    def variations(self) -> Iterable[Candidate]:
        return [Logistic(self.penalty * factor) for factor in (0.25, 4)]


@dataclass(frozen=True)
class BinnedLogistic(_SettingsMixin):
    """Ridge logistic regression on quantile bins and categories, which yields a scorecard."""

    bins: int
    penalty: float
    family = "scorecard"

    def fit(self, train_df: DataFrame) -> Classifier:
        bin_terms = _quantile_bin_terms(train_df, self.bins)
        inputs = _infer_inputs(train_df)
        indicators = [f"if({term.match_sql()}, 1D, 0D)" for term in bin_terms]
        model = _fit_logistic(
            _build_feature_pipeline(indicators, inputs).transform(train_df),
            self.penalty,
        )
        terms = [
            *bin_terms,
            *(Term(name, category=value) for name, value in inputs.categories),
        ]
        term_weights = zip(terms, model.coefficients.toArray())
        terms = tuple(
            replace(term, points=_log_odds_to_points(weight))
            for term, weight in term_weights
        )
        return Classifier.of(Scorecard(_log_odds_to_points(model.intercept), terms))

    def variations(self) -> Iterable[Candidate]:
        penalty_variants = [
            replace(self, penalty=self.penalty * factor) for factor in (0.25, 4)
        ]
        return [*penalty_variants, replace(self, bins=2 * self.bins)]


@dataclass(frozen=True)
class Forest(_SettingsMixin):
    """A random forest regressor whose leaf values are churn rates."""

    trees: int
    depth: int
    family = "random_forest"

    def fit(self, train_df: DataFrame) -> Classifier:
        inputs = _infer_inputs(train_df)
        feature_pipeline = _build_feature_pipeline(inputs.numbers(), inputs)
        model = RandomForestRegressor(
            labelCol=LABEL,
            predictionCol="churn_probability",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=5,
            # Avoid traversing every tree from its root again for each row at each level.
            cacheNodeIds=True,
            checkpointInterval=_CHECKPOINT_INTERVAL,
            seed=1,
        ).fit(feature_pipeline.transform(train_df))

        def build_probability_sql() -> str:
            return f"{_tree_ensemble_sql(model, inputs, self.depth)} / {self.trees}"

        return _build_classifier(feature_pipeline, model, build_probability_sql)

    def variations(self) -> Iterable[Candidate]:
        depth_variants = [
            replace(self, depth=max(self.depth + delta, 2)) for delta in (-2, 2)
        ]
        return [*depth_variants, replace(self, trees=2 * self.trees)]


@dataclass(frozen=True)
class BoostedTrees(_SettingsMixin):
    """Gradient-boosted trees with early stopping on a validation set of customers."""

    depth: int
    step_size: float
    family = "boosted_trees"

    def fit(self, train_df: DataFrame) -> Classifier:
        inputs = _infer_inputs(train_df)
        feature_pipeline = _build_feature_pipeline(inputs.numbers(), inputs)
        is_validation = uniform("early stop", "user_id") < _VALIDATION_FRACTION
        model = GBTClassifier(
            labelCol=LABEL,
            validationIndicatorCol="set_aside",
            maxIter=_MAX_ITERATIONS,
            maxDepth=self.depth,
            stepSize=self.step_size,
            seed=1,
        ).fit(
            feature_pipeline.transform(train_df).withColumn("set_aside", is_validation)
        )
        _check_convergence(model.getNumTrees)

        def build_probability_sql() -> str:
            return (
                f"1 / (1 + exp(-2 * {_tree_ensemble_sql(model, inputs, self.depth)}))"
            )

        return _build_classifier(feature_pipeline, model, build_probability_sql)

    def variations(self) -> Iterable[Candidate]:
        return [replace(self, depth=max(self.depth + delta, 1)) for delta in (-1, 1)]


def build_recency_baseline(even_odds_days: int = 60) -> Classifier:
    """Build the baseline a trained model must beat: churn probability rises with inactivity."""
    scaled_recency = (
        f"(coalesce(features.days_since_last_activity, 0) / {even_odds_days} - 1)"
    )
    return Classifier.of(Formula(f"0.5D + atan(2 * {scaled_recency}) / pi()"))


def build_constant_classifier(label: int) -> Classifier:
    """Build a classifier that returns `label` as the probability for every row."""
    return Classifier.of(
        Scorecard(_SATURATION_POINTS if label else -_SATURATION_POINTS)
    )


def _infer_inputs(train_df: DataFrame) -> ModelInputs:
    categories = train_df.unpivot(
        [], list(TEXT_FEATURES), "feature", "category"
    ).dropna()
    return ModelInputs(sorted(map(tuple, categories.distinct().collect())))


def _build_feature_pipeline(
    numeric_exprs: Sequence[str], inputs: ModelInputs
) -> PipelineModel:
    """Build a pipeline assembling numeric inputs and sparse one-hot categories into `features`."""
    input_cols = [f"input_{index}" for index in range(len(numeric_exprs))]
    projection = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(numeric_exprs, input_cols)
    )
    pairs = ", ".join(f"concat('{name}=', {name})" for name in TEXT_FEATURES)
    statement = f"SELECT *, {projection}, array_compact(array({pairs})) AS categories FROM __THIS__"
    vocabulary = [f"{name}={value}" for name, value in inputs.categories] or ["none"]
    return PipelineModel(
        [
            SQLTransformer(statement=statement),
            CountVectorizerModel.from_vocabulary(vocabulary, "categories", "flags"),
            VectorAssembler(inputCols=[*input_cols, "flags"], outputCol="features"),
        ]
    )


def _build_classifier(
    feature_pipeline: PipelineModel,
    model: Transformer,
    build_probability_sql: Callable[[], str],
) -> Classifier:
    return Classifier(
        PipelineModel([*feature_pipeline.stages, model]),
        lambda: Formula(build_probability_sql()),
    )


def _tree_ensemble_sql(model: Transformer, inputs: ModelInputs, depth: int) -> str:
    debug_strings = [tree.toDebugString for tree in model.trees]
    return inputs.trees_sql(debug_strings, model.treeWeights, depth)


def _fit_logistic(train_df: DataFrame, penalty: float) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        labelCol=LABEL, regParam=penalty, tol=1e-4, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(train_df.select(LABEL, "features"))
    _check_convergence(model.summary.totalIterations)
    return model


def _check_convergence(iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        raise ArithmeticError(f"the fit has not converged after {iterations} steps")


def _quantile_bin_terms(train_df: DataFrame, num_bins: int) -> list[Term]:
    fractions = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    quantiles = train_df.agg(
        *(F.percentile_approx(name, fractions) for name in NUMERIC_FEATURES)
    )
    return [
        Term(feature, lower_bound=lower, upper_bound=upper)
        for feature, edges in zip(NUMERIC_FEATURES, quantiles.first())
        for lower, upper in pairwise(
            [None, *sorted({float(edge) for edge in edges or []}), None]
        )
    ]


def _log_odds_to_points(log_odds: float) -> int:
    return round(float(log_odds) * POINTS_PER_LOG_ODDS)
