"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its vocabulary. A text is compressed
with every dictionary, and the language with the smallest compressed size is predicted.
"""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.llm.columns import sanitize_text, with_struct_fields
from churnworks.llm.workers import map_texts

UNDETERMINED = "und"

# Together with the dictionary size, this bounds the amount of data collected and broadcast.
MAX_LANGUAGES = 256

_CHARS_PER_EXAMPLE = 1024
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))

# Compress in frames of this size, or a long text would mostly match itself, not the dictionary.
_FRAME_BYTES = 2048
# Fast compression leaves literals unencoded, so only matches affect the size. If its margin is too
# low, the sizes from high compression, which also finds the shortest matches, are added.
_FAST_COMPRESSION_PARAMS = {"level": -1, "min_match": 5, "hash_log": 17}
_HIGH_COMPRESSION_PARAMS = {"level": 13, "min_match": 3}
_CONFIDENT_MARGIN = 0.15
# zstandard stores poorly compressible input raw, so without padding all short texts would tie.
_PADDING = b"\0" * 32

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries}

    def classify(self, text: str) -> tuple[str, float]:
        """Return the best language and its margin, the relative size saving over the runner-up."""
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.dictionaries) == 1:
            return next(iter(self.dictionaries)), 1.0
        words = _deduplicate_words(text)
        starts = range(0, len(words), _FRAME_BYTES)
        frames = [words[start : start + _FRAME_BYTES] + _PADDING for start in starts]
        sizes = dict.fromkeys(sorted(self.dictionaries), 0)
        for compressors in self._compressors:
            for language, compressor in compressors.items():
                sizes[language] += sum(
                    len(compressor.compress(frame)) for frame in frames
                )
            best, runner_up, *_ = sorted(sizes, key=sizes.get)
            if (margin := 1 - sizes[best] / sizes[runner_up]) >= _CONFIDENT_MARGIN:
                break
        return best, margin

    @cached_property
    def _compressors(self) -> list[dict[str, zstandard.ZstdCompressor]]:
        return [
            {
                lang: _build_compressor(content, **params)
                for lang, content in self.dictionaries.items()
            }
            for params in (_FAST_COMPRESSION_PARAMS, _HIGH_COMPRESSION_PARAMS)
        ]


def fit_language_model(
    labelled_df: DataFrame,
    examples: int = 400,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Build the dictionaries from a bounded sample determined only by the texts and labels.

    For each language, up to `examples` distinct texts are sampled by hash and truncated to 1,024
    characters. Rows with a null label or no letters are ignored. Raises ValueError if there are
    more than `MAX_LANGUAGES` labels.
    """
    texts_df = labelled_df.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    lang_counts = (
        texts_df.dropna(subset="lang").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")

    # Only the lowest hashes are sampled, so prefilter with a cutoff. Retry with a higher cutoff for
    # languages whose rows are mostly duplicates.
    cutoffs, samples = {
        lang: 3 * examples / row_count for lang, row_count in lang_counts
    }, {}
    while cutoffs:
        samples |= _sample_excerpts(texts_df, cutoffs, examples)
        undersampled = (
            lang for lang in cutoffs if len(samples.get(lang, [])) < examples
        )
        cutoffs = {
            lang: 16 * cutoffs[lang] for lang in undersampled if cutoffs[lang] < 1
        }
    return LanguageModel(
        {lang: _deduplicate_words(" ".join(samples[lang])) for lang in samples}
    )


def identify_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` (the margin, 0 to 1) and `rejected` (score below `min_margin`).

    Rejected texts still get their best language, with ties broken alphabetically. Null texts, texts
    without letters, and all texts if the model is empty get `und` with score 0 and are rejected. A
    single-language model assigns its language to all other texts with score 1. Texts are never
    truncated. Rows are classified independently, so duplicates are preserved and empty input
    returns no rows. Existing columns with the three output names are overwritten.
    """
    spark = docs_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def classify_batch(texts: pa.Array) -> pa.Array:
        results = map(broadcast_model.value.classify, texts.to_pylist())
        predictions = [
            (lang, score, score < min_margin or not score) for lang, score in results
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    result_type = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs_df, map_texts(spark, text_col, classify_batch, result_type)
    )


def _sample_excerpts(
    texts_df: DataFrame, cutoffs: dict[str, float], sample_size: int
) -> dict[str, list[str]]:
    """Return excerpts of the `sample_size` lowest-hash distinct texts within each language's cutoff."""
    cutoff = F.create_map(*(F.lit(x) for pair in cutoffs.items() for x in pair))[
        F.col("lang")
    ]
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    candidates_df = texts_df.filter(
        (hash_fraction <= cutoff) & F.col("text").rlike(r"\p{L}")
    )
    excerpt = F.left(sanitize_text("text"), F.lit(_CHARS_PER_EXAMPLE)).alias("text")
    distinct_df = candidates_df.select(
        "lang", hash_fraction.alias("draw"), excerpt
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample_df = distinct_df.withColumn("place", rank).filter(
        F.col("place") <= sample_size
    )
    sorted_excerpts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return dict(sample_df.groupBy("lang").agg(sorted_excerpts).collect())


def _deduplicate_words(text: str) -> bytes:
    """Lowercase and deduplicate words so that repetition does not improve compression."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    return b" " + b" ".join(dict.fromkeys(words)) + b" "


def _build_compressor(
    content: bytes, level: int, **overrides: int
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_FRAME_BYTES, dict_size=len(content), **overrides
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
