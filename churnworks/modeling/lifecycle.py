"""Champion/Challenger model lifecycle: training, registration and promotion."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.modeling.classifiers import Candidate, Classifier
from churnworks.modeling.formula import Formula, Model, as_formula
from churnworks.modeling.registry import (
    CHALLENGER,
    CHAMPION,
    Registry,
    StoredRegistry,
    TrainingMetadata,
)
from churnworks.modeling.search import (
    BUDGET_SECONDS,
    CANDIDATES,
    Folds,
    fold_draw,
    search_classifiers,
)
from churnworks.schemas import LABEL

# Holdout customers have the lowest `fold_draw` values, so all fall in a search's validation fold.
HOLDOUT_FRACTION = 0.2


def train_and_register_champion(
    registry: StoredRegistry,
    folds: Folds,
    candidates: Sequence[Candidate] = CANDIDATES,
    budget_seconds: float = BUDGET_SECONDS,
) -> Classifier:
    """Find the best candidate of any family, refit on all labelled rows and register as Champion.

    The refitted model's training data includes the holdout customers used in later comparisons. The
    best trial's model was trained without them, so it is stored as a proxy for those evaluations.
    """
    search = search_classifiers(folds, candidates, budget_seconds)
    best_model = search.fit_winner()
    evaluation_model = as_formula(search.best.model.stored)
    training = TrainingMetadata(
        labels_seen=len(folds.label_counts()), stand_in=evaluation_model.expression
    )
    registry.register(best_model.stored, CHAMPION, training=training)
    return best_model


def load_or_train_champion(
    registry: StoredRegistry,
    features: DataFrame,
    budget_seconds: float = BUDGET_SECONDS,
) -> tuple[Model, bool]:
    """Return the Champion loaded from storage and whether it had to be trained first.

    A Champion trained on fewer than two classes is a placeholder, retrained once more classes appear.
    """
    registry_state = registry.read()
    champion = registry_state.load(CHAMPION)
    if champion is not None and not _has_unseen_labels(
        registry_state.training(champion), features
    ):
        return champion, False
    train_and_register_champion(
        registry, Folds(features), budget_seconds=budget_seconds
    )
    return registry.read().load(CHAMPION), True


def promote_challenger(
    registry: StoredRegistry, features: DataFrame, timestamp: datetime | None = None
) -> bool:
    """Promote the Challenger to Champion if it is more accurate; return whether it was promoted.

    A model registered with an evaluation proxy (`stand_in`) is scored using that proxy.
    """
    registry_state = registry.read()
    champion = registry_state.load(CHAMPION)
    challenger = registry_state.load(CHALLENGER)
    if champion is None or challenger is None or champion.version == challenger.version:
        return False
    scores = [
        F.expr(_get_evaluation_model(registry_state, model).score_sql())
        for model in (champion, challenger)
    ]
    # Avoid `count_if`: it evaluates its condition twice, including every tree of a forest.
    correct_counts = [
        F.count(F.when((score >= 0).cast("int") == F.col(LABEL), 1)) for score in scores
    ]
    champion_correct, challenger_correct = (
        features.agg(F.array(*correct_counts).alias("hits")).first().hits
    )
    if challenger_correct <= champion_correct:
        return False
    registry.set_alias(CHAMPION, challenger.version, timestamp)
    return True


def train_and_evaluate_challenger(
    registry: StoredRegistry,
    features: DataFrame,
    run_name: str,
    timestamp: datetime | None = None,
) -> tuple[int, bool]:
    """Train and register a Challenger; return its version and whether it is now the Champion.

    The models are compared on holdout customers that neither was trained on. Rerunning with the
    same `run_name` reuses the version that the run already registered.
    """
    is_holdout = fold_draw() < HOLDOUT_FRACTION
    version = registry.read().version_of_run(run_name)
    if version is None:
        folds = Folds(features.filter(~is_holdout), seed=1)
        training = TrainingMetadata(run_name, labels_seen=len(folds.label_counts()))
        best_model = search_classifiers(folds).fit_winner()
        version = registry.register(best_model.stored, CHALLENGER, timestamp, training)
    promote_challenger(registry, features.filter(is_holdout), timestamp)
    return version, registry.read().version_of(CHAMPION) == version


def _has_unseen_labels(training: TrainingMetadata, features: DataFrame) -> bool:
    if training.labels_seen not in (0, 1):
        return False
    return features.agg(F.count_distinct(LABEL)).first()[0] > training.labels_seen


def _get_evaluation_model(registry: Registry, model: Model) -> Model:
    proxy_sql = registry.training(model).stand_in
    return model if proxy_sql is None else Formula(proxy_sql)
