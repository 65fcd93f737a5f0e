"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`. Every stage handles empty input, texts of any length, nulls
in any column and extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.llm.decontamination import find_contamination
from churnworks.llm.language_id import fit_language_model, identify_language
from churnworks.llm.minhash_dedup import find_near_duplicate_documents
from churnworks.llm.queries import packing_layout, read_table
from churnworks.llm.secret_scan import redact_secrets, scan_secrets
from churnworks.operators.joins import bloom_semi_join, bloom_anti_join
from churnworks.sources.scratch import (
    IterativeMaterializer,
    materialize,
    scratch_folder,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified by a model fitted on those with a `lang`.

    A text is dropped if it is null, has no letters or ties between languages. If no document has a
    `lang`, all are dropped. Duplicate rows are kept or dropped together.
    """
    classified = identify_language(_pack_extra_columns(docs), fit_language_model(docs))
    return _unpack_extra_columns(classified.filter("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`.

    Rows with no words or a null `doc_id` are not clustered and are kept. Only candidates for
    removal are shuffled.
    """
    docs_with_id = _pack_extra_columns(docs.filter("doc_id IS NOT NULL"))
    join_keys = ["doc_id"]
    dedup_status = (
        find_near_duplicate_documents(docs_with_id).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(dedup_status.filter("NOT kept OR count > 1"))
    candidates = bloom_semi_join(docs_with_id, duplicate_ids, join_keys).dropDuplicates(
        join_keys
    )
    representatives = candidates.join(
        duplicate_ids.filter("NOT kept"), join_keys, "anti"
    )
    deduped = bloom_anti_join(docs_with_id, duplicate_ids, join_keys).unionByName(
        representatives
    )
    return docs.filter("doc_id IS NULL").unionByName(
        _unpack_extra_columns(deduped, docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged = find_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged.filter("NOT contaminated"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Rows without secrets are unchanged."""
    scan_results = scan_secrets(docs, scratch_folder(spark, "secret_ledger"))
    masked = redact_secrets(_pack_extra_columns(docs), scan_results)
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    return _unpack_extra_columns(
        masked.withColumn("rest", F.col("rest").withField("n_chars", n_chars)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences; a null or empty text yields only its EOS token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.replace(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, rest), nesting the non-text columns in `rest` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    extra_cols = F.col("rest")
    return packed_df.select(
        *(c if c == "text" else extra_cols[c].alias(c) for c in docs.columns)
    )
