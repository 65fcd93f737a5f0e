"""Benchmark contamination detection for training documents.

Word n-grams from the benchmark items are compiled into Wu-Manber tables and broadcast, so documents
are searched without a shuffle. A benchmark too large for one broadcast is searched shard by shard.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.arrays import (
    group_values_by_row,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from churnworks.llm.columns import content_digest, with_struct_fields
from churnworks.llm.spans import find_span_gaps
from churnworks.llm.workers import map_texts
from churnworks.llm.wu_manber import WuManber
from churnworks.operators.frames import union_all
from churnworks.operators.salting import salted_lookup_join
from churnworks.sources.scratch import materialize

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCH_SCHEMA = "n_words long, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item is
    matched on every `ngram_size` consecutive words, or in full if it is shorter. The following
    columns are added, replacing any with the same name:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: the (start, end) word offsets of the matched spans;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `contaminated`: whether any item matched.

    Null and empty texts have no words and never match. An item with a null id can match but is not
    listed, and duplicate items count once. Texts are never truncated. Duplicate documents and
    documents with null ids are preserved. Either input may be empty.

    At most `shard_bytes` of item text, plus one extra item, is collected and broadcast at a time.
    """
    *other_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    annotated_df = with_struct_fields(
        docs, _search_shard(last_shard, ngram_size, text_col)
    )
    if other_shards:
        hits = union_all(
            _find_hits_by_digest(docs, shard, ngram_size, text_col)
            for shard in other_shards
        )
        annotated_df = _merge_hits(annotated_df, hits, id_col, text_col)

    gaps = find_span_gaps(F.col("hit_spans"), F.col("n_words").cast("int"))
    covered_words = F.aggregate(
        gaps, F.col("n_words"), lambda acc, gap: acc - gap["end"] + gap["start"]
    )
    is_contaminated = F.size("hit_spans") > 0
    n_hit = F.when(is_contaminated, covered_words).otherwise(0)
    return annotated_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text != ''"
    )
    items = materialize(items.distinct())
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    total_bytes, max_item_bytes = (
        items.agg(F.sum(item_bytes), F.max(item_bytes)).fillna(0).first()
    )
    shard_count = max(1, math.ceil(total_bytes / shard_bytes))

    def shard_id_expr() -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(shard_count))

    def compute_max_shard_bytes() -> int:
        return (
            items.groupBy(shard_id_expr())
            .agg(F.sum(item_bytes).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )

    while (
        total_bytes > shard_bytes
        and compute_max_shard_bytes() > shard_bytes + max_item_bytes
    ):
        shard_count += math.ceil(shard_count / 4)
    return [
        items.filter(shard_id_expr() == shard_id) for shard_id in range(shard_count)
    ]


def _search_shard(shard: DataFrame, ngram_size: int, text_col: str) -> Column:
    spark = shard.sparkSession
    index = spark.sparkContext.broadcast(_WindowIndex(shard.toArrow(), ngram_size))
    return map_texts(
        spark, text_col, lambda texts: index.value.find(texts), _MATCH_SCHEMA
    )


def _find_hits_by_digest(
    docs: DataFrame, shard: DataFrame, ngram_size: int, text_col: str
) -> DataFrame:
    texts = docs.select(F.col(text_col).alias("text"))
    matched_df = with_struct_fields(
        texts, _search_shard(shard, ngram_size, "text")
    ).filter(F.size("hit_spans") > 0)
    hits = matched_df.select(
        content_digest("text").alias("digest"), "hit_spans", "item_ids"
    )
    return materialize(hits.distinct())


def _merge_hits(
    annotated_df: DataFrame, hits: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    array_cols = ("hit_spans", "item_ids")
    hits_by_digest = hits.groupBy("digest").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in array_cols)
    )
    keyed_df = annotated_df.select(
        F.struct("*").alias("row"), content_digest(text_col).alias("digest")
    )
    row = F.col("row")
    joined_df = salted_lookup_join(
        keyed_df, hits_by_digest, ["digest"], [row[id_col]], "left"
    )
    for name in array_cols:
        merged_values = F.array_union(F.col("row")[name], F.coalesce(name, F.array()))
        row = row.withField(name, F.sort_array(merged_values))
    return joined_df.select(row.alias("row")).select("row.*")


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


class _WindowIndex:
    """An n-gram index with one matcher per length, so short patterns don't slow down longer ones."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self._item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        words, offsets = _split_normalized_words(items["text"].combine_chunks())
        encoded_words = words.dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        word_counts = np.diff(offsets)
        ngram_lengths = np.minimum(word_counts, ngram_size)

        self._tables = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]):
            item_mask = ngram_lengths == length
            ngram_counts = word_counts[item_mask] - length + 1
            ngrams = sliding_window_view(encoded_words.indices.to_numpy(), length)
            ngrams = ngrams[concat_ranges(offsets[:-1][item_mask], ngram_counts)]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_items = np.column_stack(
                [pattern_ids, np.repeat(item_indices[item_mask], ngram_counts)]
            )
            pattern_ids, postings = np.unique(
                pattern_items[pattern_items[:, 1] >= 0], axis=0
            ).T
            posting_offsets = counts_to_offsets(
                np.bincount(pattern_ids, minlength=len(patterns))
            )
            self._tables.append(
                (WuManber(patterns), posting_offsets, postings.astype(np.int32))
            )

    def find(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _split_normalized_words(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        # Insert an out-of-vocabulary sentinel after each text so matches cannot span two texts.
        word_ids = np.insert(word_ids, offsets[1:], -1)
        text_starts = offsets[:-1] + np.arange(len(texts))

        is_hit = np.zeros(len(word_ids), bool)
        pairs = [np.empty((0, 2), np.int64)]
        for positions, row_item_pairs in self._occurrences(word_ids, text_starts):
            is_hit[positions] = True
            pairs.append(row_item_pairs)
        item_rows, item_indices = np.unique(np.concatenate(pairs), axis=0).T

        span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        span_rows = np.searchsorted(text_starts, span_bounds[:, 0], "right") - 1
        starts, ends = (span_bounds - text_starts[span_rows, None]).astype(np.int32).T
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        fields = {
            "n_words": np.diff(offsets),
            "hit_spans": group_values_by_row(span_rows, spans, len(texts)),
            "item_ids": group_values_by_row(
                item_rows, self._item_ids.take(item_indices), len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _occurrences(
        self, word_ids: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the matched word positions and (text, item) index pairs for each n-gram length."""
        for matcher, posting_offsets, postings in self._tables:
            starts, pattern_ids = matcher.search(word_ids)
            row_indices = np.searchsorted(text_starts, starts, "right") - 1
            row_indices, pattern_ids = np.unique(
                np.column_stack([row_indices, pattern_ids]), axis=0
            ).T
            item_counts = (
                posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            )
            item_indices = postings[
                concat_ranges(posting_offsets[pattern_ids], item_counts)
            ]
            positions = starts[:, None] + np.arange(matcher.length)
            yield positions, np.column_stack(
                [np.repeat(row_indices, item_counts), item_indices]
            )
