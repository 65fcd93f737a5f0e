"""Text units for corpus-wide deduplication: lines or paragraphs, and word windows.

Duplicate passages often start and end mid-line, where line digests miss them, so word windows are
hashed too. Windows are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003): in every
passage of the configured length, the window with the lowest digest is kept. Two occurrences of a
passage therefore share a window regardless of context, though only about one in ten is stored.
The rest of the passage falls within that window's margins: the context on either side, each with
a word count equal to the passage length minus the window size.
"""

import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnworks.llm.arrays import counts_to_offsets

# `high` and `low` are the halves of a 128-bit digest. `before` and `after` are a window's margin
# lengths in code points; both are zero for lines and paragraphs.
UNITS_TYPE = (
    "array<struct<high: long, low: long, start: int, end: int, before: int, after: int,"
    " words: int, is_window: boolean>>"
)
STEPS_TYPE = "array<struct<digest: long, length: int>>"
_FIELD_DTYPES = {
    "high": np.int64,
    "low": np.int64,
    "start": np.int32,
    "end": np.int32,
    "before": np.int32,
    "after": np.int32,
    "words": np.int32,
    "is_window": bool,
}
_DELIMITER_PATTERNS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*+\n)++"),
}
# Indexed by code point. The last entry covers all higher code points, none of which is whitespace.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_NON_SPACE_PATTERN = f"[^{''.join(map(chr, np.flatnonzero(_IS_SPACE)))}]"
_WORDS_PER_CHUNK = 1 << 16
_WORD_BEFORE = re.compile(r"\S+\s+")
_WORD_AFTER = re.compile(r"\s+\S+")


@dataclass(frozen=True)
class UnitHasher:
    """Hashes each text's lines or paragraphs and, unless `passage_words` is None, its windows."""

    unit: Literal["line", "paragraph"]
    passage_words: int | None

    def __post_init__(self):
        if self.unit not in _DELIMITER_PATTERNS:
            raise ValueError(f"the unit must be one of {sorted(_DELIMITER_PATTERNS)}")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a passage must have at least one word")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's non-blank lines or paragraphs in order, followed by its windows."""
        units = [
            np.vstack([self._lines(text), self._windows(text)])
            for text in texts.to_pylist()
        ]
        columns = map(np.ndarray.astype, np.vstack(units).T, _FIELD_DTYPES.values())
        offsets = counts_to_offsets(
            np.array([len(text_units) for text_units in units])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(_FIELD_DTYPES))
        )

    def count(self, text: Column) -> Column:
        """Count the non-blank lines or paragraphs in a text without hashing them."""
        parts = F.split(text, _DELIMITER_PATTERNS[self.unit].pattern)
        return F.size(
            F.filter(parts, lambda part: part.rlike(_NON_SPACE_PATTERN))
        ).cast("long")

    def _lines(self, text: str) -> np.ndarray:
        digests, metadata, start = [], [], 0
        for end in [
            *(match.end() for match in _DELIMITER_PATTERNS[self.unit].finditer(text)),
            len(text),
        ]:
            if words := _normalize_text(text[start:end]).split():
                digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                metadata.append((start, end, 0, 0, len(words), False))
            start = end
        return np.hstack(
            [
                _split_digest_halves(b"".join(digests)),
                np.array(metadata, np.int64).reshape(-1, 6),
            ]
        )

    def _windows(self, text: str) -> np.ndarray:
        if (
            self.passage_words is None
            or len(word_spans := _find_word_spans(text)) < self.passage_words
        ):
            return np.empty((0, len(_FIELD_DTYPES)), np.int64)
        window_size = len(self._weights)
        digests = (
            sliding_window_view(_hash_words(text, word_spans), window_size, axis=0)
            @ self._weights
        )
        margin_words = self.passage_words - window_size
        indices = _find_local_minima(digests[:, 0], margin_words + 1)
        starts = word_spans[indices, 0]
        ends = word_spans[indices + window_size - 1, 1]
        before = starts - word_spans[np.maximum(indices - margin_words, 0), 0]
        after = (
            word_spans[
                np.minimum(indices + window_size + margin_words, len(word_spans)) - 1, 1
            ]
            - ends
        )
        constant_fields = np.full((len(indices), 2), (window_size, True))
        return np.column_stack(
            [digests[indices], starts, ends, before, after, constant_fields]
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        """One odd hash multiplier per word of a window, which spans just over 3/5 of a passage."""
        window_size = 3 * self.passage_words // 5 + 1
        return (np.random.PCG64(0).random_raw(window_size) | 1).view(np.int64)


def margin_steps(margins: pa.Array) -> pa.ListArray:
    """Return the digest and code point length of every word prefix of each margin.

    Prefixes are the 1, 2, ... words nearest the window. A margin has whitespace at the end adjacent
    to the window and a word at the other end.
    """
    digests, lengths, counts = [], [], []
    for margin in margins.to_pylist():
        words = _split_words_with_spacing(margin)
        digest = 0
        for word in words:
            digest = xxhash.xxh3_64_intdigest(
                _normalize_text(word.strip()).encode(), digest
            )
            digests.append(digest)
        lengths.extend(accumulate(map(len, words)))
        counts.append(len(words))
    columns = np.array(digests, np.uint64).view(np.int64), np.array(lengths, np.int32)
    prefixes = pa.StructArray.from_arrays(columns, ["digest", "length"])
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.array(counts)).astype(np.int32), prefixes
    )


def split_margin_words(margin: str) -> list[str]:
    """Return a margin's normalised words, ordered from the window outwards."""
    words = _normalize_text("\n".join(margin.split())).split("\n")
    return words if margin[:1].isspace() else words[::-1]


def margin_length(margin: str, n_words: int) -> int:
    """Return the code point length, with whitespace, of the `n_words` words nearest the window."""
    return sum(map(len, _split_words_with_spacing(margin)[:n_words]))


def _split_words_with_spacing(margin: str) -> list[str]:
    is_after = margin[:1].isspace()
    return (
        _WORD_AFTER.findall(margin) if is_after else _WORD_BEFORE.findall(margin)[::-1]
    )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _split_digest_halves(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _find_word_spans(text: str) -> np.ndarray:
    """Return the start and end code point offsets of each word in `text.split()`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = ~_IS_SPACE.take(code_points, mode="clip")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def _hash_words(text: str, word_spans: np.ndarray) -> np.ndarray:
    def hash_chunk(chunk: np.ndarray) -> bytes:
        # Normalisation can insert a space into a word but never a newline, so join on newlines.
        normalized = _normalize_text(
            "\n".join(text[chunk[0, 0] : chunk[-1, 1]].split())
        )
        return b"".join(map(xxhash.xxh3_128_digest, normalized.encode().split(b"\n")))

    chunk_starts = range(0, len(word_spans), _WORDS_PER_CHUNK)
    return _split_digest_halves(
        b"".join(hash_chunk(word_spans[i : i + _WORDS_PER_CHUNK]) for i in chunk_starts)
    )


def _find_local_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of the minima of all sliding windows of `window_size`, including ties."""
    minima = sliding_window_view(values, len(values) - window_size + 1).min(axis=0)
    padding = np.full(window_size - 1, np.iinfo(np.int64).min)
    shifted_minima = sliding_window_view(
        np.concatenate([padding, minima, padding]), len(values)
    )
    return np.flatnonzero(shifted_minima.max(axis=0) == values)
