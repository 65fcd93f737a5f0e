"""Running totals and ranks that avoid sorting a skewed key or a whole table in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name
from churnworks.operators.joins import lookup_join
from churnworks.sources.scratch import materialize

type Order = Sequence[Column | str]
type Measures = Mapping[str, Column] | None

# Keys with more rows than this are treated as skewed and split across tasks.
LARGE_KEY_ROWS = 100_000

_MAX_SLICES = 50_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Order,
    sums: Measures = None,
    maxima: Measures = None,
) -> DataFrame:
    """Add running `sums` and `maxima` per key, excluding the current row.

    `block` splits each key into blocks that fit in one task, and must be non-decreasing in `order`.
    Rows are sorted only within their block. Offsets from preceding blocks are computed from one
    pre-aggregated row per block. Keys and blocks must not be null. A sum over no rows is 0.
    """
    sums, maxima = sums or {}, maxima or {}
    block_keys = [*keys, "_block"]
    # The join infers this filter on one side. Applying it to both lets them reuse the `df` shuffle.
    not_null_filter = " AND ".join(
        f"{sql_name(name)} IS NOT NULL" for name in block_keys
    )
    blocked_df = df.withColumn("_block", block).filter(not_null_filter)

    block_totals_df = blocked_df.groupBy(block_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    block_window = _preceding_rows_window(keys, ["_block"])
    offsets = _window_aggregates(
        block_window, *({n: F.col(n) for n in names} for names in (sums, maxima))
    )
    offset_struct = F.struct(*(value.alias(name) for name, value in offsets.items()))
    offsets_df = block_totals_df.select(
        *block_keys,
        F.when(F.count("*").over(block_window) > 0, offset_struct).alias("_carried"),
    ).filter("_carried IS NOT NULL")

    totals = _window_aggregates(_preceding_rows_window(block_keys, order), sums, maxima)
    totals |= {name: totals[name] + F.zeroifnull(f"_carried.{name}") for name in sums}
    totals |= {name: F.greatest(totals[name], f"_carried.{name}") for name in maxima}
    return (
        blocked_df.join(offsets_df, block_keys, "left")
        .withColumns(totals)
        .drop("_block", "_carried")
    )


def with_sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Measures = None,
    maxima: Measures = None,
) -> DataFrame:
    """Add running totals like `with_running_totals` when no column bounds the block size.

    Non-skewed keys use a regular window. Only skewed keys are range-partitioned into slices,
    which costs a second shuffle.
    """
    key_counts_df = df.groupBy(*keys).count()
    skewed_keys_df = materialize(
        key_counts_df.filter(F.col("count") > LARGE_KEY_ROWS).select(*keys)
    )
    window_aggs = _window_aggregates(
        _preceding_rows_window(keys, order), sums or {}, maxima or {}
    )
    if skewed_keys_df.isEmpty():
        return df.withColumns(window_aggs)
    regular_totals_df = lookup_join(df, skewed_keys_df, keys, "anti").withColumns(
        window_aggs
    )
    sliced_df = with_range_slices(
        lookup_join(df, skewed_keys_df, keys, "semi"), [*keys, *order]
    )
    skewed_totals_df = with_running_totals(
        sliced_df, keys, F.col("slice"), order, sums, maxima
    )
    return regular_totals_df.unionByName(skewed_totals_df.drop("slice"))


def with_range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order` into roughly equal slices and add the partition ID as `slice`.

    Ties are broken by row position in a materialized copy, which is stable across task retries.
    Range boundaries are sampled, so the result is also materialized to ensure that all consumers
    see the same boundaries.
    """
    materialized_df = materialize(df)
    # Set the count explicitly: AQE uses compressed size and would coalesce slices of duplicates.
    num_slices = min(materialized_df.count() // LARGE_KEY_ROWS + 1, _MAX_SLICES)
    indexed_df = materialized_df.withColumn("_place", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(num_slices, *order, "_place").drop(
        "_place"
    )
    return materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))


def with_global_rank(df: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based `rank` and the total row count as `rank_count`. `order` must have no ties."""
    sliced_df = with_range_slices(df, order)
    ranked_df = with_running_totals(
        sliced_df, [], F.col("slice"), order, sums={"rank": F.lit(1)}
    )
    rank_count = F.lit(sliced_df.count()).cast("bigint")
    return ranked_df.withColumns(
        {"rank": F.col("rank") + 1, "rank_count": rank_count}
    ).drop("slice")


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _window_aggregates(
    window: WindowSpec, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        **{
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in sums.items()
        },
        **{name: F.max(value).over(window) for name, value in maxima.items()},
    }
