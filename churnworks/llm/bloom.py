"""A blocked Bloom filter, built with an aggregation and probed without a shuffle.

A key sets one bit in each of the eight words of a single block, so a probe touches one cache line
(Putze, Sanders and Singler, 2007).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.arrays import group_values_by_row
from churnworks.llm.columns import evaluate_once, with_struct_fields
from churnworks.llm.workers import distribute_library

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Six hash bits select the bit within each word; the block index depends on all 64.
_BIT_INDEX_WIDTH = 6


class BlockedBloomFilter:
    """A Bloom filter over a single-column DataFrame of keys. It has no false negatives.

    At 16 bits per key the false positive rate is about 0.1%. The filter is capped at `max_bytes`
    to bound the broadcast size; beyond that capacity, the false positive rate increases.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
    ):
        target_bytes = min(keys.count() * bits_per_key // 8, max_bytes)
        block_count = max(target_bytes // _BLOCK_BYTES - 1, 0) | 1
        hashed_df = keys.toDF("key").select(F.xxhash64("key").alias("hash"))
        word_exprs = [
            F.bit_or(
                F.expr(
                    f"shiftleft(1L, int(shiftright(hash, {word * _BIT_INDEX_WIDTH}) & 63))"
                )
            )
            for word in range(_WORDS_PER_BLOCK)
        ]
        populated_blocks = (
            hashed_df.groupBy(F.pmod("hash", F.lit(block_count)))
            .agg(*word_exprs)
            .toArrow()
        )
        block_indices, *word_columns = (
            column.to_numpy() for column in populated_blocks.columns
        )
        blocks = np.zeros((block_count, _WORDS_PER_BLOCK), np.int64)
        blocks[block_indices] = np.column_stack(word_columns)
        distribute_library(keys.sparkSession)
        self.size_bytes = blocks.nbytes
        self._blocks = keys.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(self, key: Column) -> Column:
        """Return false only if `key` is definitely absent. Its type must match the filter's keys."""
        return self._probe(F.array(F.xxhash64(key)))[0]

    def with_possible_hits(self, df: DataFrame, keys: Column) -> DataFrame:
        """Add a `hits` column with the elements of the `keys` array that the filter might contain."""

        def with_hashes(key_array: Column) -> Column:
            hashes = F.transform(key_array, lambda key: F.xxhash64(key))
            return F.struct(key_array.alias("hits"), hashes.alias("_hashes"))

        candidates = F.zip_with(
            "hits",
            self._probe(F.col("_hashes")),
            lambda key, is_hit: F.when(is_hit, key),
        )
        hashed_df = with_struct_fields(df, evaluate_once(keys, with_hashes))
        return hashed_df.withColumn("hits", F.array_compact(candidates)).drop("_hashes")

    def _probe(self, hash_lists: Column) -> Column:
        broadcast_blocks = self._blocks

        @F.arrow_udf("array<boolean>")
        def probe(batch: pa.Array) -> pa.Array:
            hashes = batch.flatten().to_numpy()
            bit_indices = (
                hashes[:, None] >> (np.arange(_WORDS_PER_BLOCK) * _BIT_INDEX_WIDTH)
            ) & 63
            is_hit = (
                (
                    broadcast_blocks.value[hashes % len(broadcast_blocks.value)]
                    >> bit_indices
                )
                & 1
            ).all(axis=1)
            row_indices = pc.list_parent_indices(batch).to_numpy()
            return group_values_by_row(row_indices, pa.array(is_hit), len(batch))

        return probe(hash_lists)
