"""Scratch storage in the shared checkpoint folder, or in the warehouse if none is configured."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnworks.sources.folders import Folder


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a folder that all executors can access. It is deleted when the application exits."""
    return _unique_folder(spark, prefix).create_temporary()


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Folder]:
    """Like `scratch_folder`, but deleted when the `with` block exits. Use for large files."""
    return _unique_folder(spark, prefix).created_for_block()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage and reading them back.

    The copy truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    return _write_and_reload(scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def brief_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the `with` block exits. Use for large data."""
    with temporary_folder(rows.sparkSession, "rows") as folder:
        yield _write_and_reload(folder, rows)


class IterativeMaterializer:
    """Materializes a DataFrame on each loop iteration, keeping only the latest copy."""

    def __init__(self):
        self._folder: Folder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous copy, then delete that copy."""
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, "rows"
        )
        materialized_df = _write_and_reload(self._folder, rows)
        if previous_folder is not None:
            previous_folder.release_temporary()
        return materialized_df


def _write_and_reload(folder: Folder, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _unique_folder(spark: SparkSession, prefix: str) -> Folder:
    return _scratch_root(spark) / f"{prefix}_{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    warehouse_dir = Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).absolute()
    if warehouse_dir.path.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir / "scratch"
