"""Test MinHash near-duplicate clusters against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnworks.llm import queries
from churnworks.llm.classes import find_connected_components
from churnworks.llm.linking import link_within_groups
from churnworks.llm.minhash import MinHash
from churnworks.llm.minhash_dedup import find_near_duplicate_documents
from churnworks.operators.frames import create_local_df
from churnworks.plain_sql import load_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    numbered,
    random_text,
    reference_components,
    with_conflicting_columns,
    random_words,
)


def brute_force(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingles), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = reference_components(range(len(texts)), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in roots.items()]


def apply_random_edits(words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"edit{rng.random()}"
    return " ".join(edited_words)


@pytest.mark.parametrize("block_rows", [2048, 16], ids=["whole groups", "split groups"])
def test_clusters_match_brute_force(spark, block_rows):
    base = random_words(100, "base")
    chain = random_words(700, "chain")
    passage = random_text(60, "passage")
    texts = [apply_random_edits(base, n % 7, n) for n in range(150)]
    texts += [" ".join(chain[i : i + 80]) for i in range(0, 600, 10)]
    texts += [f"{passage} {random_text(n % 30, n)}" for n in range(90)]
    texts += [random_text(50, f"alone {n}") for n in range(30)]
    texts += [
        "One two",
        "ONE\ttwo\n",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a a a a a",
        "a a a a a a",
        "a",
    ]
    random.Random(1).shuffle(texts)
    result = find_near_duplicate_documents(
        make_documents_df(spark, texts), block_rows=block_rows
    )
    assert_same_rows(result, brute_force(texts))


def test_handles_edge_case_rows_and_threshold_ties(spark):
    long_text = random_text(300_000, "long")
    tie = random_words(44, "tie")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (-6, "A"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} more"),
        (9, " ".join(tie)),
        (10, " ".join(tie[:34])),
    ]
    rows += [(11, " ".join(tie[11:]))]
    assert_same_rows(
        find_near_duplicate_documents(with_conflicting_columns(numbered(spark, rows))),
        [(n, 0, n, True) for n in (1, 2, 3, 4)]
        + [
            (None, 1, None, True),
            (5, 1, -6, False),
            (5, 1, -6, False),
            (-6, 1, -6, True),
        ]
        + [(7, 299_996, 7, True), (8, 299_997, 7, False)]
        + [(9, 40, 9, True), (10, 30, 9, False), (11, 29, 11, True)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_documents(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("shared_words", "least", "most"), [(64, 2000, 2000), (28, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, least, most
):
    originals = [random_words(84, n) for n in range(2000)]
    texts = [
        " ".join(words[:size]) for size in (84, shared_words) for words in originals
    ]
    sketches = MinHash().sketch(pa.array(texts))
    left = np.arange(2000)
    bands = np.array(sketches.field("bands").to_pylist())
    candidates = left[(bands[:2000] == bands[2000:]).any(axis=1)]
    passes_filter = MinHash().signature_test(sketches.field("signature"))
    assert len(candidates) > 100
    assert least <= passes_filter(candidates, candidates + 2000).sum() <= most


def test_hot_group_needs_linear_comparisons_and_edges(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(_):
        def match_all(left, _):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    df = spark.range(20_000).selectExpr("0L AS group", "id", "1 AS weight")
    edges_df = link_within_groups(
        df, df.selectExpr("id", "'' AS payload"), make_matcher, 500
    )
    assert edges_df.count() < 21_000 and comparisons.value < 21_000
    assert (
        edges_df.groupBy("root").count().agg({"count": "max"}).first()[0] < 20_000 / 10
    )
    assert_same_rows(
        find_connected_components(edges_df).groupBy("component").count(), [(0, 20_000)]
    )


def test_connected_components_label_long_chains_with_min_id(spark):
    edges = [(n, n + 1) for n in range(60) if n != 40]
    result = find_connected_components(
        create_local_df(spark, edges, "one long, other long")
    )
    assert_same_rows(result, reference_components(range(61), edges).items())


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(result, load_sql("near_duplicates"), medium_dir)
