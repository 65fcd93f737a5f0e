"""Backfill incremental jobs by replaying archived rows in landing order."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.frames import union_all
from churnworks.session import default_settings, run_concurrently
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import temporary_folder, scratch_folder


def landing_periods(*boundaries: date) -> list[Column]:
    """Return filters that split rows by `landed_at` at ascending timestamps or dates (midnight)."""
    times = [
        F.lit(boundary.isoformat()).cast("timestamp_ntz") for boundary in boundaries
    ]
    lower_bounds = [F.lit(True), *(F.col("landed_at") >= time for time in times)]
    upper_bounds = [*(F.col("landed_at") < time for time in times), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def replay_as_streams[R](
    job: Callable[..., R], *tables: DataFrame, num_periods: int = 2
) -> R:
    """Run a streaming job over archived tables, in a scratch folder, and return its last result.

    The archived time range is split into equal periods, which are written as input files one at a
    time. After each period the job is called with one stream per table and its working folder, and
    resumes from its saved state.
    """
    spark = tables[0].sparkSession
    folder = scratch_folder(spark, "stream")
    # Each shuffle partition has its own state store, so scale to the input instead of using 200.
    num_files = sum(len(df.inputFiles()) for df in tables)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_files, spark.sparkContext.defaultParallelism)
        )
    }
    with (
        default_settings(spark, shuffle_settings),
        temporary_folder(spark, "deliveries") as root,
    ):
        tables_by_folder = {
            (root / str(index)).create(): df for index, df in enumerate(tables)
        }
        streams = [
            spark.readStream.schema(df.schema).parquet(input_folder.path)
            for input_folder, df in tables_by_folder.items()
        ]

        def write_period(period: Column, input_folder: Folder) -> None:
            tables_by_folder[input_folder].filter(period).write.parquet(
                input_folder.path, mode="append"
            )

        for period in landing_periods(*_equal_period_boundaries(tables, num_periods)):
            run_concurrently(spark, partial(write_period, period), tables_by_folder)
            result = job(*streams, folder)
    return result


def _equal_period_boundaries(
    tables: Sequence[DataFrame], num_periods: int
) -> list[date]:
    landing_times_df = union_all(table.select("landed_at") for table in tables)
    first, last = landing_times_df.selectExpr(
        "min(landed_at)", "max(landed_at)"
    ).first()
    if first is None:
        return []
    return [
        first + (last - first) * index / num_periods for index in range(1, num_periods)
    ]
