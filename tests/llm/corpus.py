"""Builders for small test corpora. All texts here and in these tests are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.operators.frames import create_local_df

SYLLABLES = {
    "ka": "ka ki ku mo ra to na shi",
    "ze": "zer sch ung ein lich ü",
    "ru": "до ма ри на ко",
}

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row rest digest version rank weight group host path rule hits blob rules secrets pii "
    "score Rejected lang_pred n_words n_hit contaminated hit_spans item_ids n_tokens kept removed "
    "component_id vector copies piece start length ids offset sequence_id _salt _block"
).split() + ["with.dot"]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential doc_ids from 0."""
    return numbered(spark, enumerate(texts))


def numbered(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def random_words(count: int, seed: object, vocab_size: int = 10**9) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(num_words: int, seed: object) -> str:
    return " ".join(random_words(num_words, seed))


def random_language_text(language: str, num_words: int, seed: int | str) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_token_ids(tokenizer_file: str, texts: list[str]) -> list[list[int]]:
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    if tokenizer_file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def random_concatenations(
    pieces: Sequence[str], count: int, most_pieces: int = 40
) -> list[str]:
    """Concatenate pieces at random to exercise edge cases at their boundaries."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(pieces, k=rng.randrange(most_pieces))) for _ in range(count)
    ]


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
