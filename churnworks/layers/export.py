"""Pseudonymized export of the feature table for external analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.times import format_time
from churnworks.schemas import FEATURES, LABEL
from churnworks.sources.folders import Folder
from churnworks.sources.swaps import FolderSwapper

EXPORT_FOLDER = "features"

_EXPORTED_TIMESTAMP_COLUMNS = ("creation_date", "last_transaction", "last_event")


def pseudonymize(features: DataFrame, salt: str) -> DataFrame:
    """Return the features, label and timestamps keyed by a salted SHA-256 hash of the user id."""
    if not salt:
        raise ValueError("without a salt, anyone who knows an id can find its key")
    return features.select(
        F.sha2(F.concat(F.lit(salt), "user_id"), 256).alias("user_key"),
        *(format_time(F.col(name)).alias(name) for name in _EXPORTED_TIMESTAMP_COLUMNS),
        *FEATURES,
        LABEL,
    )


def export_features(features: DataFrame, root: Folder, salt: str) -> DataFrame:
    """Overwrite the JSON export in `<root>/features` and read it back. The salt is not exported."""
    export_df = pseudonymize(features, salt)
    FolderSwapper(root).replace({EXPORT_FOLDER: export_df.write.format("json")})
    return root.spark.read.schema(export_df.schema).json((root / EXPORT_FOLDER).path)
