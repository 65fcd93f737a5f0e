"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from churnworks.llm import queries
from churnworks.llm.binary_codes import BinaryQuantizer
from churnworks.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from churnworks.operators.frames import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_components, with_conflicting_columns


def make_embeddings_df(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return create_local_df(spark, rows, schema).repartition(3)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degree, roots[n], roots[n] == n) for n, degree in zip(ids.tolist(), degrees)
    ]


@pytest.mark.parametrize(
    ("dimensions", "block_rows"),
    [(64, 2048), (5, 100), (100, 20)],
    ids=["one tile", "many tiles", "bands"],
)
def test_near_duplicates_match_brute_force(spark, dimensions, block_rows):
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((60, dimensions))[rng.zipf(1.4, 700) % 60]
    noise = rng.standard_normal(centroids.shape) * rng.choice(
        [0, 0.1, 0.15, 0.3], (700, 1)
    )
    vectors = ((centroids + noise) * rng.choice([1, 50], (700, 1))).astype(np.float32)
    rows = [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    search = CosineSearch(block_rows=block_rows)
    assert (search.banding(400)[0] > 1) == (block_rows == 20)
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), search),
        brute_force(rows),
    )


def test_cosine_estimates_are_unbiased_and_above_lower_bound():
    pair = np.array([[1.0, 0, 0], [0.98, math.sqrt(1 - 0.98**2), 0]])
    estimates, bounds = [], []
    for seed in range(2000):
        quantizer = BinaryQuantizer(3, seed)
        codes, factors = quantizer.encode(pair[:1])
        estimates.append(
            quantizer.estimate(codes, factors, quantizer.rotate(pair[1:])).item()
        )
        bounds.append(quantizer.lowest_estimates(factors, 0.98, risk=1e-6).item())
    assert np.mean(estimates) == pytest.approx(0.98, abs=0.002)
    assert (np.array(estimates) > bounds).all() and np.mean(bounds) > 0.85


def test_comparisons_per_vector_stay_far_below_label_group_size():
    search = CosineSearch()
    bands, planes = search.banding(10**9)
    assert bands * 10**9 / 2**planes < 10**9 / 5_000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    rows += [(23, [-1.0, -1.0], 0), (24, [1.0, 1.0], 1), (None, [1.0, 1.0], 0)]
    cluster = [
        (30, [1e300] * 2, 0),
        (31, [1e-300] * 2, 0),
        (32, [1.0] * 2, 0),
        (32, [1.0] * 2, 0),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                make_embeddings_df(spark, rows + cluster, "double")
            )
        ),
        [(n, 0, n, True) for n, *_ in rows]
        + [(n, 3, 30, n == 30) for n, *_ in cluster],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    assert_same_rows(queries.embedding_duplicates(spark, small_dir), brute_force(rows))
