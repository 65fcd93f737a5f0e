"""Corpus operators configured with production settings, ready to run on a dataset directory.

The directory contains `documents`, `benchmark`, `embeddings` and `pages`, each as `<name>.parquet`.
Caches and ledgers are created empty in scratch storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.llm.decontamination import find_contamination
from churnworks.llm.embedding_dedup import find_near_duplicate_vectors
from churnworks.llm.language_id import fit_language_model, identify_language
from churnworks.llm.minhash_dedup import find_near_duplicate_documents
from churnworks.llm.packing import tokenize_into_pieces, pack_pieces
from churnworks.llm.pii import find_pii
from churnworks.llm.repeated_units import remove_repeated_units
from churnworks.llm.secret_scan import scan_secrets
from churnworks.llm.token_counts import count_tokens
from churnworks.llm.tokenizing import Tokenizer
from churnworks.llm.url_filter import apply_url_rules
from churnworks.operators.frames import create_local_df
from churnworks.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a summary of the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster within its label."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans and counts for the four most common kinds."""
    findings = find_pii(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return findings.select(
        "doc_id", *_build_span_summary_columns("pii", ("email", "ip", "card", "phone"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles."""
    return find_near_duplicate_documents(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's best-matching URL rule and whether the page is allowed."""
    rules = create_local_df(spark, URL_RULES, "url string, verdict string")
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds `TOKEN_LIMIT`."""
    docs = read_table(spark, sf_dir, "documents")
    cache = scratch_folder(spark, "token_cache")
    counts = count_tokens(docs, Tokenizer(TOKENIZER_FILE), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus and report the removed spans."""
    deduplicated = remove_repeated_units(read_table(spark, sf_dir, "documents"))
    zero = F.lit(0).cast("long")
    removed_chars = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    n_removed = F.size("removed").cast("long")
    return deduplicated.withColumns(
        {
            "n_removed": n_removed,
            "removed_chars": removed_chars,
            "changed": n_removed > 0,
        }
    )


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans and counts for the three most common kinds."""
    docs = read_table(spark, sf_dir, "documents")
    ledger = scratch_folder(spark, "secret_ledger")
    findings = scan_secrets(docs, ledger)
    return findings.select(
        "doc_id", *_build_span_summary_columns("secrets", ("assign", "access", "hex"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    )
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in its training sequence."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, Tokenizer(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _build_span_summary_columns(
    spans_col: str, base_kinds: Sequence[str]
) -> list[Column]:
    """Build a count per base kind, a digest of the base-kind spans, and a string of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    ]
