"""Exact total and distinct row counts for wide DataFrames with few duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name
from churnworks.operators.frames import union_all
from churnworks.operators.joins import bloom_semi_join
from churnworks.sources.scratch import materialize


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `distinct_rows`. Nulls compare as equal.

    A row with a unique hash has no duplicates, so only its hash is shuffled. The remaining rows
    are compared on all columns, so hash collisions do not affect the result.

    The first pass runs eagerly and computes both the hash counts and the total row count. A second
    pass is needed only if some rows share a hash.
    """
    columns = list(map(sql_name, df.columns))
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    # Hashes are never null, so also count every row under a null key to get the grand total.
    keys = hashed.selectExpr("stack(2, _hash, NULL) AS _hash")
    hash_counts = materialize(
        keys.groupBy("_hash").count().filter("count > 1 OR _hash IS NULL")
    )
    total = hash_counts.filter("_hash IS NULL")
    duplicate_hashes = hash_counts.filter("_hash IS NOT NULL")

    candidates = bloom_semi_join(hashed, duplicate_hashes, ["_hash"])
    duplicate_counts = candidates.groupBy(columns).agg(
        (F.count("*") - 1).alias("_surplus")
    )
    counts = union_all([total.select("count"), duplicate_counts.select("_surplus")])
    row_count = F.zeroifnull(F.sum("count"))
    duplicates = F.zeroifnull(F.sum("_surplus"))
    return counts.agg(
        row_count.alias("row_count"), (row_count - duplicates).alias("distinct_rows")
    )
