"""Find each window margin's longest common prefix with earlier margins in a single ordered pass."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from churnworks.llm.text_units import margin_length, split_margin_words

_INPUT_COLUMNS = (
    "high",
    "low",
    "is_before",
    "version",
    "start",
    "end",
    "cut_length",
    "margin",
)
_PASSTHROUGH_COLUMNS = ["id", "version", "start", "is_before"]


class _Occurrence(NamedTuple):
    id: pa.Scalar
    version: int
    start: int
    end: int
    margin: str


# Maps each next word to the earliest occurrence with that prefix and to its child trie.
type _Trie = dict[str, tuple[_Occurrence, _Trie]]


def longest_reaches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield margins matching an earlier one beyond `cut_length`, with the match length and source.

    Input must be grouped by window and side, earliest occurrence first. Only one group is held in
    memory at a time. Margins with a null `cut_length` serve only as references for later ones.
    """
    group_key, trie, seen = None, {}, set()
    for batch in batches:
        ids, matches, kept_ids = batch["id"], [], []
        has_cut_length = (
            batch["cut_length"].is_valid().to_numpy(zero_copy_only=False).tolist()
        )
        rows = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in _INPUT_COLUMNS
            )
        )
        for row, (
            high,
            low,
            is_before,
            version,
            start,
            end,
            cut_length,
            margin,
        ) in enumerate(rows):
            if group_key != (high, low, is_before):
                group_key = (high, low, is_before)
                trie = {}
                seen = set()
            if margin in seen and not has_cut_length[row]:
                continue
            seen.add(margin)
            word_count, source = _insert_margin(
                trie, _Occurrence(ids[row], version, start, end, margin)
            )
            if (
                has_cut_length[row]
                and word_count
                and (length := margin_length(margin, word_count)) > cut_length
            ):
                matches.append(
                    (
                        row,
                        length,
                        source.start,
                        margin_length(source.margin, word_count),
                    )
                )
                kept_ids.append(source.id.as_py())
        if matches:
            row_indices, *match_cols = np.array(matches, np.int32).T
            passthrough_cols = (
                batch.select(_PASSTHROUGH_COLUMNS).take(row_indices).columns
            )
            yield pa.record_batch(
                [*passthrough_cols, pa.array(kept_ids, ids.type), *match_cols],
                names=[
                    *_PASSTHROUGH_COLUMNS,
                    "kept_id",
                    "length",
                    "kept_start",
                    "kept_length",
                ],
            )


def _insert_margin(trie: _Trie, current: _Occurrence) -> tuple[int, _Occurrence | None]:
    """Insert a margin and return the word count and earliest source of its longest prefix match.

    Windows that overlap the current one don't count as earlier occurrences.
    """
    word_count, source = 0, None
    for depth, word in enumerate(split_margin_words(current.margin), 1):
        if (node := trie.get(word)) is None:
            trie[word] = current, (children := {})
        else:
            earliest, children = node
            if (
                earliest.version != current.version
                or earliest.end <= current.start
                or earliest.id != current.id
            ):
                word_count, source = depth, earliest
        trie = children
    return word_count, source
