"""Use historical snapshots to predict which customers will not order in the next 30 days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.layers.snapshots import OUTCOME_DAYS
from churnworks.modeling.classifiers import Candidate
from churnworks.modeling.search import CANDIDATES, Folds
from churnworks.schemas import LABEL
from churnworks.sources.scratch import materialize


def predict_lapses(
    snapshots: DataFrame, as_of_date: date, candidate: Candidate = CANDIDATES[0]
) -> DataFrame:
    """Return (user_id, lapsed, lapse_probability) for the snapshot taken on `as_of_date`.

    The model is trained only on snapshots whose outcome window had closed by that date.
    """
    lapsed = ~F.col("ordered_next_30_days")
    snapshots = materialize(snapshots)
    train_df = snapshots.filter(
        F.col("snapshot_date") <= as_of_date - timedelta(days=OUTCOME_DAYS)
    )
    model = Folds(train_df.withColumn(LABEL, lapsed.cast("int")), count=1).fit(
        candidate
    )
    predictions = model.predict(snapshots.filter(F.col("snapshot_date") == as_of_date))
    return predictions.select(
        "user_id",
        lapsed.alias("lapsed"),
        F.col("churn_probability").alias("lapse_probability"),
    )
