"""Near-duplicate clustering of embedding vectors within each label.

Each distinct vector is quantized to a binary code and a correction factor. Tasks estimate cosine
similarity from the codes, one tile (pair of blocks) at a time, and recompute in double precision
only the pairs that the confidence bound cannot rule out. They return a link count and one edge per
vector rather than every matching pair.

To avoid quadratic work on large labels, vectors are first bucketed with banded random-hyperplane
locality-sensitive hashing (LSH); see `CosineSearch.banding`.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.llm.arrays import merge_labels
from churnworks.llm.binary_codes import coder_for
from churnworks.llm.classes import find_connected_components
from churnworks.llm.columns import with_struct_fields
from churnworks.llm.workers import distribute_library
from churnworks.operators.salting import salted_lookup_join, with_group_totals
from churnworks.sources.scratch import materialize

_ELEMENTS_PER_CHUNK = 1 << 20
_MAX_PLANES_PER_BAND = 48
_VECTOR_KEY = ["label", "digest"]
_VECTOR_SPACE_KEY = ["label", "dimensions"]
_BUCKET_KEY = [*_VECTOR_SPACE_KEY, "band", "key"]
_ENCODED_TYPE = pa.struct(
    {"code": pa.binary(), "factor": pa.float32(), "keys": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and recall settings for the cosine similarity search.

    A pair exactly at `threshold` is missed with probability at most `miss_probability`, split evenly
    between LSH and the confidence bound. Each task holds two blocks of about `block_rows` vectors.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-6
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    def banding(self, vectors: int) -> tuple[int, int]:
        """Return the (bands, hyperplanes per band) that meet the miss probability with the fewest tiles.

        More hyperplanes give smaller buckets but require more bands. For up to a few blocks of
        vectors, a single band with no hyperplanes is cheapest.
        """
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        log_miss_prob = math.log(self.miss_probability / 2)
        candidates = [(1, 0)] + [
            (math.ceil(log_miss_prob / math.log1p(-(collision_prob**planes))), planes)
            for planes in range(1, _MAX_PLANES_PER_BAND + 1)
        ]
        return min(
            candidates,
            key=lambda c: c[0] * math.ceil(vectors / 2 ** c[1] / self.block_rows),
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: CosineSearch = CosineSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for each vector. Ids must be integers.

    Two rows are linked if they have the same label and dimensionality and their cosine similarity
    meets the threshold. `n_links` counts the other directly linked rows, `component_id` is the
    smallest id in the connected component, and the row with that id is marked `kept`.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero or contain a
    null or non-finite value. Rows with a null id are also unlinked, and are kept with a null
    component. A duplicate row counts as another copy of its vector, and vectors with the same
    smallest id share a component. Empty input returns no rows, and other columns are dropped.
    """
    distribute_library(embeddings.sparkSession)
    df = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    row_id = F.col("id")
    digest = F.arrow_udf(_hash_vectors, "binary")("vector")
    df = materialize(df.withColumn("digest", F.when(row_id.isNotNull(), digest)))
    valid_df = df.filter("label IS NOT NULL AND digest IS NOT NULL")
    distinct_df = valid_df.groupBy(_VECTOR_KEY).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )

    tiles = _split_buckets_into_tiles(
        _with_binary_codes(distinct_df, config), config.block_rows
    ).groupBy(*_BUCKET_KEY, "low", "high")
    result_schema = distinct_df.select(
        *_VECTOR_KEY, "id", row_id.alias("root"), row_id.alias("links")
    ).schema
    tile_links = materialize(
        tiles.applyInArrow(
            lambda tile: _aggregate_tile_links(tile, config), result_schema
        )
    )
    link_counts = tile_links.groupBy(_VECTOR_KEY).agg(F.sum("links").alias("links"))
    components = find_connected_components(tile_links.select("id", "root"))

    joined_df = distinct_df.join(link_counts, _VECTOR_KEY, "left").join(
        components, "id", "left"
    )
    vector_results = joined_df.select(
        *_VECTOR_KEY,
        (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", row_id)
    return salted_lookup_join(
        df.drop("vector"), vector_results, _VECTOR_KEY, ["id"], "left"
    ).select(
        row_id.alias(id_col),
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        row_id.eqNullSafe(component).alias("kept"),
    )


def _with_binary_codes(distinct_df: DataFrame, config: CosineSearch) -> DataFrame:
    """Add codes, factors and LSH keys, dropping vectors with a unique (label, dimensions)."""

    @F.arrow_udf("code binary, factor float, keys array<long>")
    def encode(vectors: pa.Array, group_sizes: pa.Array) -> pa.Array:
        return _encode_vectors(vectors, group_sizes.to_numpy(), config)

    dimensions_df = distinct_df.withColumn("dimensions", F.size("vector"))
    comparable_df = with_group_totals(
        dimensions_df, _VECTOR_SPACE_KEY, {"peers": F.count("*")}, ["id"], "peers > 1"
    )
    return materialize(
        with_struct_fields(comparable_df, encode("vector", "peers")).drop("peers")
    )


def _split_buckets_into_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Split each LSH bucket into blocks and replicate each block to every tile it belongs to."""
    banded_df = encoded_df.select("*", F.posexplode("keys").alias("band", "key"))
    banded_df = banded_df.withColumn("keys", F.slice("keys", 1, F.col("band")))
    colliding_df = with_group_totals(
        banded_df, _BUCKET_KEY, {"size": F.count("*")}, ["id"], "size > 1"
    )
    block_count = F.ceil(F.col("size") / block_rows)
    block_id = F.pmod(F.xxhash64("digest"), block_count)
    replicated_df = colliding_df.withColumn(
        "other", F.explode_outer(F.sequence(F.lit(0), block_count - 1))
    )
    tile_cols = {
        "home": block_id,
        "low": F.least(block_id, "other"),
        "high": F.greatest(block_id, "other"),
    }
    return replicated_df.withColumns(tile_cols).drop("size", "other")


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Return a digest for each finite, non-zero vector, and null otherwise."""

    def hash_vector(values: np.ndarray | None) -> bytes | None:
        is_valid = values is not None and np.isfinite(values).all() and values.any()
        return (
            hashlib.blake2b(values.tobytes(), digest_size=16).digest()
            if is_valid
            else None
        )

    return pa.array(
        map(hash_vector, vectors.to_numpy(zero_copy_only=False)), pa.binary()
    )


def _encode_vectors(
    vectors: pa.Array, group_sizes: np.ndarray, config: CosineSearch
) -> pa.Array:
    shapes = np.column_stack([pc.list_value_length(vectors).to_numpy(), group_sizes])
    unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    encoded = [None] * len(vectors)
    for shape_id, (dimensions, group_size) in enumerate(unique_shapes.tolist()):
        bands, planes = config.banding(group_size)
        rng = np.random.default_rng([config.seed, 1])
        normals = rng.standard_normal((bands, dimensions, planes))
        row_indices = np.flatnonzero(shape_ids == shape_id)
        matrix = _to_scaled_matrix(vectors.take(row_indices))
        band_keys = np.column_stack(
            [(matrix @ band > 0) @ (1 << np.arange(planes)) for band in normals]
        )
        codes, factors = coder_for(dimensions, config.seed).encode(matrix)
        for row_idx, *fields in zip(row_indices, map(bytes, codes), factors, band_keys):
            encoded[row_idx] = tuple(fields)
    return pa.array(encoded, _ENCODED_TYPE)


def _aggregate_tile_links(tile: pa.Table, config: CosineSearch) -> pa.Table:
    """Return each linked vector's link count and the smallest id in its component within the tile."""
    tile = tile.sort_by("id")
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_linked_pairs(tile, config):
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = merge_labels(roots, left, right)
    result = tile.select([*_VECTOR_KEY, "id"]).append_column(
        "root", tile["id"].take(roots)
    )
    return result.append_column("links", pa.array(link_counts)).filter(link_counts > 0)


def _iter_linked_pairs(
    tile: pa.Table, config: CosineSearch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile's pairs that meet the threshold, skipping any that collided in an earlier band."""
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    earlier_keys = pc.list_flatten(tile["keys"]).to_numpy().reshape(len(tile), -1)
    chunk_size = max(
        1, _ELEMENTS_PER_CHUNK // (vectors.shape[1] + earlier_keys.shape[1])
    )
    for candidates in _iter_candidate_pairs(tile, vectors, config):
        for left, right in np.hsplit(
            candidates, range(chunk_size, candidates.shape[1], chunk_size)
        ):
            is_first_collision = (earlier_keys[left] != earlier_keys[right]).all(axis=1)
            left = left[is_first_collision]
            right = right[is_first_collision]
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_linked = dot_products / (norms[left] * norms[right]) >= config.threshold
            yield left[is_linked], right[is_linked]


def _iter_candidate_pairs(
    tile: pa.Table, vectors: np.ndarray, config: CosineSearch
) -> Iterator[np.ndarray]:
    """Yield pairs across the tile's two blocks whose estimate meets the lower confidence bound."""
    quantizer = coder_for(vectors.shape[1], config.seed)
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    factors, block_ids, low, high = (
        tile[name].to_numpy() for name in ("factor", "home", "low", "high")
    )
    lower_bounds = quantizer.lowest_estimates(
        factors, config.threshold, config.miss_probability / 2
    )
    first_block = np.flatnonzero(block_ids == low)
    second_block = np.flatnonzero(block_ids == high)
    rotated = quantizer.rotate(vectors[second_block])
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // len(tile))
    for chunk in np.split(first_block, range(chunk_size, len(first_block), chunk_size)):
        estimates = quantizer.estimate(codes[chunk], factors[chunk], rotated)
        row_indices, col_indices = np.nonzero(estimates >= lower_bounds[chunk, None])
        pairs = np.stack([chunk[row_indices], second_block[col_indices]])
        yield pairs[:, pairs[0] < pairs[1]] if low[0] == high[0] else pairs
