"""Cluster near-duplicate documents with MinHash LSH.

1. Sketch every text in one pass and collapse exact duplicates to one representative.
2. Treat representatives that share a band as candidates, and apply the Bayesian test to their
   signatures to form candidate clusters.
3. Shuffle only the texts in those clusters and verify their links on the full shingle sets.

Candidate pairs are never materialized; see `linking` for how large buckets and clusters are split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.llm.bloom import BlockedBloomFilter
from churnworks.llm.classes import find_connected_components
from churnworks.llm.columns import content_digest, sanitize_text
from churnworks.llm.linking import link_within_groups
from churnworks.llm.minhash import SKETCH_TYPE, MinHash
from churnworks.llm.workers import map_texts
from churnworks.operators.salting import salted_lookup_join
from churnworks.sources.scratch import materialize

# When sizing blocks, this many bytes of text count as one additional row.
_BYTES_PER_ROW = 2048


def find_near_duplicate_documents(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    block_rows: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id, kept) for each document. Ids must be integers.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    counts as one shingle. `component_id` is the smallest id in the connected component, and that
    document is flagged `kept`. Pairs exactly at the threshold are linked; pairs below it never are.

    Null texts, texts without words and rows with a null id are never linked. Rows with a null id
    are kept with a null component. Texts are never truncated. Duplicate rows get the same result,
    and texts with the same minimum id count as one document. Empty input returns no rows, and other
    columns are dropped. `block_rows` bounds memory use and does not affect the results.
    """
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sketches_df = materialize(
        texts_df.select(
            "id",
            content_digest("text").alias("digest"),
            (1 + F.floor(F.octet_length("text") / _BYTES_PER_ROW)).alias("weight"),
            F.inline(
                F.array(
                    map_texts(docs_df.sparkSession, "text", minhash.sketch, SKETCH_TYPE)
                )
            ),
        )
    )
    linkable_df = sketches_df.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("weight", "bands", "signature")
    )
    deduped_df = materialize(
        linkable_df.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )

    clusters_df = _find_candidate_clusters(deduped_df, minhash, block_rows)
    components_df = find_connected_components(
        _verify_candidate_links(clusters_df, texts_df, minhash, block_rows)
    )

    linked_df = deduped_df.join(components_df, "id", "left")
    lookup_df = linked_df.select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    digests_df = sketches_df.select("id", "digest", "n_shingles")
    doc_id = F.col("id")
    component = F.when(doc_id.isNotNull(), F.coalesce("component", doc_id))
    return salted_lookup_join(digests_df, lookup_df, ["digest"], ["id"], "left").select(
        doc_id.alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        doc_id.eqNullSafe(component).alias("kept"),
    )


def _find_candidate_clusters(
    deduped_df: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return (group, id, weight) for texts in a candidate pair that passes the Bayesian test."""
    buckets_df = deduped_df.select(
        F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
    )
    signatures_df = deduped_df.select("id", F.col("signature").alias("payload"))
    links_df = link_within_groups(
        buckets_df, signatures_df, minhash.signature_test, block_rows
    )
    clusters_df = find_connected_components(links_df).toDF("id", "group")
    return materialize(clusters_df.join(deduped_df.select("id", "weight"), "id"))


def _verify_candidate_links(
    clusters_df: DataFrame, texts_df: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    candidates_df = texts_df.filter(
        BlockedBloomFilter(clusters_df.select("id")).might_contain(F.col("id"))
    )
    payloads_df = candidates_df.select("id", sanitize_text("text").alias("payload"))
    return link_within_groups(clusters_df, payloads_df, minhash.text_test, block_rows)
