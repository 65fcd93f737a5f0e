"""Deterministic fixed-size sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.draws import uniform
from churnworks.operators.fanout import fan_out
from churnworks.sources.scratch import materialize


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Each row gets a pseudorandom score derived from its values, and the lowest scores are selected,
    so the sample is independent of row order and partitioning. Duplicate rows are numbered first
    so that each gets its own score.
    """
    distinct_df = materialize(df.groupBy(df.columns).agg(F.count("*").alias("_copies")))
    total_rows = distinct_df.agg(F.sum("_copies")).first()[0] or 1
    score = uniform(seed, F.to_json(F.struct(*df.columns)), "_copy")
    scored_df = fan_out(distinct_df, "_copies", "_copy").withColumn("_draw", score)

    # Only low scores can be selected. Pre-filtering keeps the final sort close to the sample size.
    cutoff = (2 * size + 100) / total_rows
    while cutoff < 1 and scored_df.filter(F.col("_draw") < cutoff).count() < size:
        cutoff *= 2
    sample_df = (
        scored_df.filter(F.col("_draw") < cutoff)
        .orderBy("_draw", *df.columns)
        .limit(size)
    )
    return sample_df.select(df.columns)
