"""Deterministic random sampling based on a row's key.

A seeded `rand()` can change with partitioning and task retries. Hashing the key instead makes
every sample reproducible wherever it is recomputed.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_string


def uniform(seed: int | str, *key: Column | str) -> Column:
    """Sample uniformly from [0, 1). Different seeds give independent samples for the same key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def normal(mean: float, stddev: float, seed: int | str, *key: Column | str) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log1p(-uniform(f"{seed}/radius", *key)))
    return mean + stddev * radius * F.cos(math.tau * uniform(f"{seed}/angle", *key))


def choice(values: Sequence[str], draw: Column) -> Column:
    """Select one of `values` with equal probability, given a uniform `draw`."""
    values_array = F.expr(f"array({', '.join(map(sql_string, values))})")
    return F.get(values_array, (draw * len(values)).cast("int"))


def weighted_choice(weights: Mapping[str | None, float], draw: Column) -> Column:
    """Select a key with probability proportional to its weight, given a uniform `draw`."""
    *thresholds, total = accumulate(weights.values())
    index = sum(
        ((draw >= threshold / total).cast("int") for threshold in thresholds), F.lit(0)
    )
    return F.get(F.lit(list(weights)), index)


def uuid(seed: int | str, *key: Column | str) -> Column:
    """Generate a deterministic string in UUID version 4 format."""
    digest = F.sha2(F.concat_ws("/", F.lit(seed), *key), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
