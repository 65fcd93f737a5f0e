"""Test sequence packing with token id round trips and against known optima."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnworks.llm import queries
from churnworks.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from churnworks.llm.packing_plan import plan_sequences
from churnworks.llm.tokenizing import Tokenizer
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    numbered,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(queries.TOKENIZER_FILE)


def sequence_count(packed, capacity):
    """Return the number of sequences, asserting that they are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(deadline=None, database=None, derandomize=True)
@given(
    counts=st.dictionaries(st.integers(1, 60), st.integers(1, 10**11)),
    large_share=st.sampled_from([0, 0.1, 0.25, 0.5]),
    groups=st.integers(1, 40),
)
def test_plan_assigns_every_piece_exactly_once(counts, large_share, groups):
    assigned_counts = Counter()
    for num_sequences, free, contents in plan_sequences(
        counts, 60, large_share, groups
    ):
        assert (
            num_sequences > 0
            and 0 <= free == 60 - sum(n * count for n, count in contents) < 60
        )
        for length, count in contents:
            assigned_counts[length] += num_sequences * count
    assert assigned_counts == counts


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    def count_sequences(large_share):
        counts = {51: 600, 27: 600, 26: 600, 23: 1200}
        return sum(
            pattern.sequences
            for pattern in plan_sequences(counts, 100, large_share, 10)
        )

    assert (count_sequences(large_share=0.2), count_sequences(large_share=1)) == (
        900,
        1100,
    )


def test_plan_reclaims_capacity_lost_to_length_rounding():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 1, 50_000).clip(1, 4096).astype(int)
    )
    patterns = plan_sequences(
        Counter(lengths.tolist()), 4096, large_share=0.25, groups=256
    )
    assert (
        sum(pattern.sequences for pattern in patterns) < 1.0005 * lengths.sum() / 4096
    )


def test_packing_round_trips_every_document(spark, tokenizer):
    texts = [random_text(n % 23, n) for n in range(200)] + ["a " * 63, "a " * 64]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, texts), tokenizer, 64, end_id=7),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (piece.doc_id, piece.offset, piece.length) in sequence.pieces
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        ids = np.frombuffer(sequence.ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.doc_id] += ids.tolist()
    expected = reference_token_ids(queries.TOKENIZER_FILE, texts)
    assert restored == {n: [*ids, 7] for n, ids in enumerate(expected)}


def test_packing_skewed_lengths_is_efficient_and_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 100, 1 + pmod(hash(id), 3000)) AS length"
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr
    )
    packed = pack_pieces(pieces_df, 4096).collect()
    assert (
        sequence_count(packed, 4096)
        < 1.005 * sum(piece.length for piece in packed) / 4096
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 4096), packed)


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a b"),
        (3, "a b"),
        (4, "the " * 1_200_000),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(numbered(spark, rows)), tokenizer, 1000, 1
    )
    extra = "'mine' AS offset", "'mine' AS rank", "'mine' AS row"
    packed = pack_pieces(
        pieces_df.selectExpr("doc_id", "piece", "length", *extra), 1000
    ).collect()
    assert sequence_count(packed, 1000) == 1201 and packed[0].rank == "mine"
    lengths = Counter((piece.doc_id, piece.length) for piece in packed)
    assert lengths == {
        (1, 1): 1,
        (2, 1): 1,
        (None, 2): 1,
        (3, 3): 2,
        (4, 1000): 1200,
        (4, 1): 1,
    }

    assert queries.packing_layout(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10)


def test_query_packs_all_tokens_near_optimally(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids(queries.TOKENIZER_FILE, [doc.text for doc in docs])
    ):
        tokens = np.array([*ids, 1], "<u4")
        for n, chunk in enumerate(np.split(tokens, range(4096, len(tokens), 4096))):
            expected.append((doc.doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk)))
    packed = queries.packed_pieces(spark, small_dir).collect()
    assert_same_rows([piece[:5] for piece in packed], expected)
    assert (
        sequence_count(packed, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )
