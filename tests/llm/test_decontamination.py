"""Test benchmark decontamination against a brute-force search."""

import re

import numpy as np
import pytest

from churnworks.llm import queries
from churnworks.llm.decontamination import find_contamination
from churnworks.llm.wu_manber import WuManber
from churnworks.operators.frames import create_local_df
from churnworks.plain_sql import load_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_concatenations,
    numbered,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items):
    doc_words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item)) for item_id, item in items
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(doc_words) - size + 1):
            if size and tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(str(item_id))
    return len(doc_words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, 3, 20_000).astype(np.int32)
    patterns = np.unique([text[i : i + length] for i in range(0, 19_000, 200)], axis=0)[
        ::2
    ]
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (i, pattern_ids.get(tuple(text[i : i + length]))) for i in range(len(text))
    ]
    matches = sorted(zip(*WuManber(patterns).search(text)))
    assert matches and matches == [pair for pair in expected if pair[1] is not None]


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 600], ids=["one shard", "several shards"]
)
def test_finds_all_matching_ngrams(spark, shard_bytes):
    texts = random_concatenations(
        ["a ", "A,", "b\n", "é ", "É_", "1-", "😀 ", " "], 300, most_pieces=90
    )
    items = [
        (n, text[: 8 + 3 * n]) for n, text in enumerate(texts[:25]) if len(text) > 8
    ]
    items += [(3, texts[100]), (98, None), (99, "?!")]
    docs_df = make_documents_df(spark, texts)
    result = find_contamination(
        docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )
    expected = [(n, *brute_force(text, items)) for n, text in enumerate(texts)]
    assert 20 < sum(row[-1] for row in expected) < 280
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(result.select(*columns), expected)


def test_handles_edge_case_rows(spark):
    item = random_text(12, "item")
    long_text = f"{random_text(600_000, 'long')} {item.upper()}"
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, long_text),
        (4, "x, y"),
        (4, "x, y"),
        (5, "x"),
    ]
    items_df = make_benchmark_df(
        spark, [(7, item), (7, item), (10, item), (None, "X Y"), (8, "y x")]
    )
    result = find_contamination(
        with_conflicting_columns(numbered(spark, rows)), items_df
    )
    spans = [
        (row.doc_id, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in result.collect()
    ]
    assert_same_rows(
        spans,
        [(1, [], []), (2, [], []), (5, [], []), (4, [(0, 2)], []), (4, [(0, 2)], [])]
        + [(None, [(0, 12)], ["10", "7"]), (3, [(600_000, 600_012)], ["10", "7"])],
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert_same_rows(result.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.benchmark_contamination(spark, small_dir)
    assert_matches_sql(result, load_sql("benchmark_contamination"), small_dir)
