"""Token counting backed by a persistent cache, so each distinct text is encoded only once."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.columns import content_digest
from churnworks.llm.due_texts import (
    select_pending_texts,
    compute_fingerprint,
    select_representatives,
)
from churnworks.llm.tokenizing import Tokenizer
from churnworks.llm.workers import map_texts
from churnworks.operators.salting import salted_lookup_join
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize
from churnworks.sources.tables import Table


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_folder: Folder,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, n_bytes, n_tokens) for each document; `n_bytes` is the UTF-8 size of its text.

    The cache is keyed by normalised text digest and tokenizer version. Only distinct texts missing
    from the cache are encoded, and their counts are appended atomically. Multiple tokenizers can
    share a cache, but concurrent writers are not supported.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and rows with null
    ids are preserved, empty input returns no rows, and other columns are dropped.
    """
    cache = Table(cache_folder)
    text = F.coalesce(text_col, F.lit(""))
    hashed_docs = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        compute_fingerprint(text),
        _normalize_text(text, tokenizer).alias("text"),
    ).withColumn("digest", content_digest("text"))
    doc_keys = materialize(hashed_docs.drop("text"))

    cache_misses = select_representatives(doc_keys, "digest")
    if cache.exists():
        cache_misses = cache_misses.join(
            _read_cached_counts(cache, tokenizer), "digest", "anti"
        )
    cache_misses = materialize(cache_misses)
    if not cache.exists() or not cache_misses.isEmpty():
        uncached_texts = select_pending_texts(
            hashed_docs.drop("id", "n_bytes"), doc_keys, cache_misses, "digest"
        )
        # Counts are much smaller than their texts; rebalance to avoid one small file per task.
        cache.append(
            _count_uncached_tokens(uncached_texts, tokenizer).hint(
                "rebalance", "digest"
            ),
            batch="",
        )

    with_counts = salted_lookup_join(
        doc_keys, _read_cached_counts(cache, tokenizer), ["digest"], ["id"]
    )
    return with_counts.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _normalize_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Collapse and trim whitespace if doing so cannot change the tokenizer's output."""
    if tokenizer.ignores_spacing:
        return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))
    return text


def _read_cached_counts(cache: Table, tokenizer: Tokenizer) -> DataFrame:
    return (
        cache.read().filter(F.col("tokenizer") == tokenizer.version).drop("tokenizer")
    )


def _count_uncached_tokens(
    uncached_texts: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    spark = uncached_texts.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(broadcast_tokenizer.value.encode(texts)).cast(
            pa.int64()
        )

    n_tokens = map_texts(spark, "text", count_batch_tokens, "long").alias("n_tokens")
    return uncached_texts.select(
        F.lit(tokenizer.version).alias("tokenizer"), "digest", n_tokens
    )
