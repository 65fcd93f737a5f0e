"""Salted joins for skewed keys.

Each row is assigned one of `NUM_SALTS` salts. The aggregation that finds the distinct keys also
records each key's salts in a bitmask, and the other side is replicated only for those salts. A rare
key therefore costs one row and a hot key is distributed across all salts, with no separate pass to
detect skew. Adaptive query execution (AQE) splits any partitions that are still too large.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.joins import JoinKind, lookup_join

# One salt per bit of a bigint bitmask, excluding the sign bit.
NUM_SALTS = 63


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: JoinKind = "inner",
) -> DataFrame:
    """Run `joins.lookup_join` with the join keys salted by a hash of `salt_cols`."""
    salted_df = _with_salt(df, salt_cols)
    matched_df = lookup_join(
        salted_df.groupBy(*keys).agg(_salt_bitmask()), lookup_df, keys
    )
    return _join_by_salt(salted_df, matched_df, keys, how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_cols: Sequence[Column | str],
    having: Column | str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Only rows in groups that satisfy `having` are returned. Null is treated as a regular key.
    """
    salted_df = _with_salt(df, salt_cols)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups_df = salted_df.groupBy(*keys).agg(_salt_bitmask(), *agg_exprs).filter(having)
    return _join_by_salt(salted_df, groups_df, keys, "inner")


def _with_salt(df: DataFrame, salt_cols: Sequence[Column | str]) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_by_salt(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    bitmask = F.col("_salts")
    single_salt = F.array(F.bit_count(bitmask - 1))
    multiple_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)), lambda n: F.getbit(bitmask, n) == 1
    )
    active_salts = F.when(F.bit_count(bitmask) == 1, single_salt).otherwise(
        multiple_salts
    )
    replicated_df = groups_df.withColumn("_salt", F.explode_outer(active_salts)).drop(
        "_salts"
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
