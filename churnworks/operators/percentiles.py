"""Exact percentiles from value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.joins import lookup_join
from churnworks.operators.running import with_running_totals

_VALUES_PER_BLOCK = 2**20


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return a `percentiles` array per key, with the nearest-rank value for each of `percents`.

    `counts` must have one row per key and non-null integer `value`, with its frequency in `rows`.
    It is scanned more than once. Spark's built-in exact percentile is avoided because it holds all
    of a key's values in a single task.
    """
    totals = counts.groupBy(*keys).agg(F.sum("rows").alias("all_rows"))
    block = F.floor(F.col("value") / _VALUES_PER_BLOCK)
    running_counts = with_running_totals(
        counts, keys, block, ["value"], sums={"rows_below": F.col("rows")}
    )
    scaled_rank = (F.col("rows_below") + F.col("rows")) * 100
    percentiles = [
        F.min(F.when(scaled_rank >= F.col("all_rows") * percent, F.col("value")))
        for percent in percents
    ]
    grouped = lookup_join(running_counts, totals, keys).groupBy(*keys)
    return grouped.agg(F.array(*percentiles).alias("percentiles"))
