"""Skew-aware lookup joins and key filters for large tables."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

type JoinKind = Literal["inner", "left", "semi", "anti"]

# Keys with more rows than this are salted into buckets of roughly this size.
HOT_KEY_ROWS = 200_000

_SAMPLES_PER_SALT = 50
# Keys beyond this limit each hold under 0.1% of the rows and are left to adaptive query execution.
_MAX_HOT_KEYS = 1_000
# Bloom filter size in 64-bit words (caps the broadcast size), and bits each key sets in its word.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup_df` with one row per key.

    The join is null-safe; filter null keys out of `lookup_df` if they should not match.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A plain equi-join would reuse the partitioning of the aggregation that produced
    `lookup_df`, sending a hot key to a single task. The null-safe condition requires a different
    partitioning, which forces a shuffle of `lookup_df` and enables the split. Spark still decides
    whether to broadcast `lookup_df` based on its size.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Run `lookup_join` with hot keys salted, at the cost of an extra scan of the keys in `rows`.

    AQE detects skew by compressed size, so it misses hot keys whose rows are duplicates. This
    function counts a sample of rows instead; the sample affects only the distribution, not the
    result. The salt comes from the input partition ID, so it also spreads duplicate rows and is
    stable across task retries.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(rows.select(key_hash.alias("key")))
    if not hot_keys:
        return lookup_join(rows, lookup_df, keys, how)
    map_entries = ", ".join(
        f"{hot_key}L, {count}" for hot_key, count in hot_keys.items()
    )
    num_salts = F.when(
        key_hash.isin(list(hot_keys)), F.expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn(
        "_salt", F.explode_outer(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    max_words: int = _FILTER_WORDS,
) -> DataFrame:
    """Return rows whose key is in `other`, plus some false positives, without shuffling `rows`.

    Builds a fixed-size Bloom filter from the keys of `other`. The false positive rate is about
    1 in 2,000 with one million keys and 1 in 16 with ten million. Key types must match on both
    sides. Lower `max_words` to shrink the filter when there are few rows to exclude.
    """
    return _probe_bloom_filter(rows, other, keys, min(max_words, _FILTER_WORDS), "semi")


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` excludes, also without shuffling `rows`."""
    return _probe_bloom_filter(rows, other, keys, _FILTER_WORDS, "anti")


def with_keys_of(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other`, using an exact, null-safe semi join."""
    distinct_keys = other.select(*keys).distinct()
    return skew_lookup_join(
        bloom_semi_join(rows, other, keys), distinct_keys, keys, "semi"
    )


def filter_to_matching_periods(
    rows: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter each month or year column of `rows` to the values in `other`, including null.

    There are fewer than 120,000 possible months, so the values are inlined as a filter predicate.
    Unlike a join, this lets the scan prune the partitions of all other periods.
    """
    periods = other.select(*columns).distinct().collect()
    for name in columns:
        values = {row[name] for row in periods}
        is_match = F.col(name).isin(sorted(values - {None}))
        rows = rows.filter(
            is_match | F.col(name).isNull() if None in values else is_match
        )
    return rows


def _probe_bloom_filter(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    word_count: int,
    how: JoinKind,
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(word_count))
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * n).cast("int") for n in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bits) == bits
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _find_hot_keys(keys: DataFrame) -> dict[int, int]:
    """Map each key estimated to exceed `HOT_KEY_ROWS` rows to its number of salt buckets."""
    sample = keys.sample(min(_SAMPLES_PER_SALT / HOT_KEY_ROWS, 1.0), seed=0)
    salt_counts = sample.groupBy("key").agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT).alias("shares")
    )
    return dict(
        salt_counts.filter("shares > 1").orderBy(F.desc("shares")).take(_MAX_HOT_KEYS)
    )
