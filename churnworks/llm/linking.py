"""Link the members of arbitrarily large groups using a pairwise test.

Pairs are generated only within a task, which skips already connected pairs and emits one link per
member. A group too large for one task is processed in two steps:

1. Split it into blocks and replicate a few anchor members to every block. If most members are
   similar, the blocks connect through the same anchor in linear time.
2. Test members outside the largest component against all others, in tiles of two blocks.

Every pair is therefore either tested or known to be connected, and no task holds more than two
blocks.
"""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.arrays import merge_labels
from churnworks.llm.workers import distribute_library
from churnworks.operators.salting import salted_lookup_join, with_group_totals
from churnworks.sources.scratch import materialize

# Takes two arrays of row indices and returns a boolean mask of the linked pairs.
type PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a pair test from a batch of payloads.
type TestMaker = Callable[[pa.Array], PairTest]

_ANCHOR_COUNT = 8
_TILE_KEY = ["group", "low", "high"]


def link_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    make_test: TestMaker,
    block_weight: int,
) -> DataFrame:
    """Return (id, root) links with the same connectivity as the matching pairs within each group.

    `members_df` has integer columns `group`, `id` and `weight`, and `payloads_df` has `id` and
    `payload`. The total weight of a block is approximately `block_weight`.
    """
    totals = {"size": F.count("*"), "total": F.sum("weight"), "last": F.max("id")}
    multi_member_df = with_group_totals(
        members_df, ["group"], totals, ["id"], having="size > 1"
    )
    blocks_df = _assign_blocks(multi_member_df.join(payloads_df, "id"), block_weight)
    block_results_df = materialize(_link_tiles(blocks_df, make_test, block_weight))
    links_df = block_results_df.select("id", "root")

    unresolved_df = block_results_df.filter("unsettled")
    if unresolved_df.isEmpty():
        return links_df
    cross_block_df = _link_tiles(
        _assign_tiles(unresolved_df, block_weight), make_test, block_weight
    )
    return links_df.unionByName(cross_block_df.select("id", "root"))


def _draw(salt: str, num_buckets: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "id"), num_buckets)


def _assign_blocks(df: DataFrame, block_weight: int) -> DataFrame:
    num_blocks = F.least(F.ceil(F.col("total") / block_weight), "size")
    primary_block = _draw("block", num_blocks)
    # Always anchor the largest id: with the smallest, the links of all blocks would share a hot key.
    is_anchor = (F.col("id") == F.col("last")) | (
        _draw("anchor", "size") < _ANCHOR_COUNT
    )
    target_blocks = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    return df.withColumn("low", F.explode_outer(target_blocks)).withColumns(
        {
            "high": F.col("low"),
            "side": F.col("id"),
            "part": F.col("id"),
            "is_anchor": is_anchor,
            "unsettled": (num_blocks > 1) & (F.col("low") == primary_block),
        }
    )


def _assign_tiles(df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate rows to tiles (pairs of blocks) for cross-block comparison.

    Blocks of the minor components are numbered first and paired with every block. Blocks of the
    main (largest) component are paired only with minor blocks.
    """
    components_df = df.groupBy("group", "part").agg(F.sum("weight").alias("weight"))
    layout_df = components_df.groupBy("group").agg(
        F.max(F.struct("weight", "part"))["part"].alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    multi_component_df = salted_lookup_join(
        df, layout_df.filter("stray_blocks > 0"), ["group"], ["id"]
    )

    in_main = F.col("part") == F.col("main")
    num_minor_blocks = F.col("stray_blocks")
    block = F.when(in_main, num_minor_blocks + _draw("tile", "main_blocks")).otherwise(
        _draw("tile", num_minor_blocks)
    )
    num_tiles = F.when(in_main, num_minor_blocks).otherwise(
        num_minor_blocks + F.col("main_blocks")
    )
    replicated_df = multi_component_df.withColumn(
        "other", F.explode_outer(F.sequence(F.lit(0), num_tiles - 1))
    )
    return replicated_df.withColumns(
        {
            "low": F.least(block, "other"),
            "high": F.greatest(block, "other"),
            "side": F.when(block == F.col("other"), F.col("id")).otherwise(block),
            "is_anchor": F.lit(False),
            "unsettled": F.lit(False),
        }
    )


def _link_tiles(df: DataFrame, make_test: TestMaker, batch_weight: int) -> DataFrame:
    """Test the pairs in each tile that differ in `side` and aren't known to share a `part`.

    In the output, `root` is the smallest id in the member's component, and `part` is the smallest
    anchor id in that component, if there is one. Only rows flagged `unsettled` keep their payload.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_on_tile_boundaries(batches, batch_weight):
            yield _build_link_results(
                tiles, _label_components(tiles, make_test(tiles["payload"]))
            )

    distribute_library(df.sparkSession)
    member_cols = ["id", "part", "weight", "unsettled", "payload"]
    partitioned_df = df.select(
        *_TILE_KEY, "side", "is_anchor", *member_cols
    ).repartition(*_TILE_KEY)
    schema = df.select(
        "group", *member_cols, F.col("id").alias("root")
    ).schema.toNullable()
    return partitioned_df.sortWithinPartitions(*_TILE_KEY, "id").mapInArrow(
        link_partition, schema
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
    return np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])


def _rebatch_on_tile_boundaries(
    batches: Iterator[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of approximately `batch_weight` without splitting a tile."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = _find_tile_starts(rows)
        weights = rows["weight"].to_numpy()
        batch_ids = (np.cumsum(weights) - weights)[starts] // batch_weight
        boundaries = starts[np.diff(batch_ids, prepend=-1) > 0]
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        pending = rows[boundaries[-1] :]
    if pending is not None:
        yield pending


def _label_components(tiles: pa.RecordBatch, pair_test: PairTest) -> np.ndarray:
    """Label each row with the index of the first row in its connected component.

    Comparisons are vectorized across all tiles, in order of increasing row distance.
    """
    starts = _find_tile_starts(tiles)
    ends = np.r_[starts[1:], len(tiles)]
    tile_ids = np.repeat(np.arange(len(starts)), ends - starts)
    sides = tiles["side"].to_numpy()
    component_keys = np.unique(tiles["part"].to_numpy(), return_inverse=True)[
        1
    ] + tile_ids * len(tiles)
    _, first_rows, component_ids = np.unique(
        component_keys, return_index=True, return_inverse=True
    )
    labels = first_rows[component_ids]

    active = np.arange(len(tiles))
    for distance in count(1):
        active = active[active + distance < ends[tile_ids[active]]]
        if not len(active):
            return labels
        candidates = active + distance
        left = active[
            (labels[active] != labels[candidates])
            & (sides[active] != sides[candidates])
        ]
        if len(left) and len(left := left[pair_test(left, left + distance)]):
            labels = merge_labels(labels, left, left + distance)
            is_disconnected = np.maximum.reduceat(labels, starts) != starts
            active = active[is_disconnected[tile_ids[active]]]


def _build_link_results(tiles: pa.RecordBatch, labels: np.ndarray) -> pa.RecordBatch:
    anchors = np.flatnonzero(tiles["is_anchor"].to_numpy(zero_copy_only=False))
    anchor_labels, first_indices = np.unique(labels[anchors], return_index=True)
    representatives = np.arange(len(tiles))
    representatives[anchor_labels] = anchors[first_indices]
    roots = tiles["id"].take(labels)
    is_unresolved = tiles["unsettled"]
    is_resolved = ~is_unresolved.to_numpy(zero_copy_only=False)
    result = pa.record_batch(
        {
            "group": tiles["group"],
            "id": tiles["id"],
            "part": tiles["id"].take(representatives[labels]),
            "weight": tiles["weight"],
            "unsettled": is_unresolved,
            "payload": tiles["payload"].take(
                pa.array(np.arange(len(tiles)), mask=is_resolved)
            ),
            "root": roots,
        }
    )
    return result.filter(pc.or_(is_unresolved, pc.not_equal(tiles["id"], roots)))
