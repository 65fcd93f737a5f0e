"""Explode each row into a variable number of copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1_000


def fan_out(
    df: DataFrame, count_col: str, index_col: str, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Rows with a null count or a count below 1 are dropped. Counts up to `chunk` are exploded without
    a shuffle. Larger counts are first split into chunks and repartitioned, which avoids oversized
    arrays and straggler tasks.
    """
    count = F.col(count_col).cast("bigint")
    small_df = df.filter(count.between(1, chunk)).withColumn("_first", F.lit(1))
    chunk_starts = F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    large_df = (
        df.filter(count > chunk)
        .withColumn("_first", chunk_starts)
        .repartition(parallelism)
    )
    indices = F.sequence("_first", F.least(count, F.col("_first") + (chunk - 1)))
    return (
        small_df.unionByName(large_df)
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )
