"""Test data builders that let each test specify only the columns it needs.

All names, emails and addresses here and in the tests are synthetic.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.operators.frames import create_local_df
from churnworks.schemas import FEATURE_TYPES, LABEL, Feed
from churnworks.sources.folders import Folder

LANDED_AT = datetime(2025, 3, 1)


class SimulatedInterrupt(Exception):
    """Raised to simulate a job being killed externally."""


def parse_time(time: str) -> datetime:
    """Parse `MM-dd`, with an optional time of day, as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{time}")


def text(time: str) -> str:
    """Return `parse_time(time)` in the feeds' timestamp format."""
    return parse_time(time).strftime("%m-%d-%Y %H:%M:%S")


def raw(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    """Build a DataFrame of raw feed records with `landed_at`. Omitted feed columns are null."""
    schema = StructType(list(feed.schema)).add("landed_at", "timestamp_ntz")
    return _records_to_df(
        spark, schema, [{"landed_at": LANDED_AT, **record} for record in records]
    )


def make_features_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a DataFrame of user_id, the model features and the label. Omitted columns are null."""
    types = {"user_id": "string", **FEATURE_TYPES, LABEL: "int"}
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )
    return _records_to_df(spark, schema, records)


def get_file_mtimes(folder: Folder) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    files = (path for path in Path(folder.path).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def write_text_file(folder: Folder, name: str, *lines: str) -> None:
    """Write lines to a text file in a folder, creating the folder if needed."""
    Path(folder.create().path, name).write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the shared Spark session's config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _records_to_df(spark: SparkSession, schema: StructType, records) -> DataFrame:
    assert all(record.keys() <= set(schema.names) for record in records)
    return create_local_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )
