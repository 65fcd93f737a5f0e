"""Test token counts against the reference tokenizer libraries, and the token count cache."""

import pyarrow as pa
import pytest

from churnworks.llm import queries, tokenizing
from churnworks.llm.token_counts import count_tokens
from churnworks.llm.tokenizing import Tokenizer
from churnworks.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_concatenations,
    reference_token_ids,
    numbered,
    with_conflicting_columns,
)

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_TEXTS = random_concatenations(
    [
        *"  \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\0'sΣİé😀1.",
        "the",
        "<|endoftext|>",
        "</s>",
    ],
    1500,
) + ["control \x01 characters\x01"]


@pytest.mark.parametrize("file", FILES)
def test_token_ids_match_reference_even_when_word_cache_is_full(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 1000)
    tokenizer = Tokenizer(file)
    texts = pa.array(EDGE_CASE_TEXTS)
    batches = [
        tokenizer.encode(texts[start : start + 100])
        for start in range(0, len(texts), 100)
    ]
    assert pa.concat_arrays(batches).to_pylist() == reference_token_ids(
        file, EDGE_CASE_TEXTS
    )
    assert tokenizer.ignores_spacing == file.startswith("word")


def test_tokenizers_share_cache_without_collisions(spark, folder):
    for file in FILES:
        result_df = count_tokens(
            make_documents_df(spark, EDGE_CASE_TEXTS), Tokenizer(file), folder
        )
        encoded = enumerate(
            zip(EDGE_CASE_TEXTS, reference_token_ids(file, EDGE_CASE_TEXTS))
        )
        assert_same_rows(
            result_df, [(n, len(text.encode()), len(ids)) for n, (text, ids) in encoded]
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, folder):
    tokenizer = Tokenizer(FILES[0])
    cache = Table(folder)
    count_tokens(
        make_documents_df(spark, ["a b", "a b", " a\n\nb", "c"]), tokenizer, folder
    )
    assert cache.read().count() == 2
    count_tokens(make_documents_df(spark, ["c"]), tokenizer, folder)
    assert len(cache.live_commits()) == 1
    result_df = count_tokens(
        make_documents_df(spark, ["a\tb", "x y z", "x y z"]), tokenizer, folder
    )
    assert_same_rows(result_df, [(0, 3, 2), (1, 5, 3), (2, 5, 3)])
    assert cache.read().count() == 3


def test_handles_edge_case_rows(spark, folder):
    tokenizer = Tokenizer(FILES[0])
    assert count_tokens(make_documents_df(spark, []), tokenizer, folder).isEmpty()
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "the " * 1_500_000),
        (4, "a"),
        (4, "a"),
    ]
    assert_same_rows(
        count_tokens(
            with_conflicting_columns(numbered(spark, rows)), tokenizer, folder
        ),
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 1),
            (3, 6_000_000, 1_500_000),
            (4, 1, 1),
            (4, 1, 1),
        ],
    )


def test_query_counts_match_reference_tokenizer(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    counts = map(
        len, reference_token_ids(queries.TOKENIZER_FILE, [doc.text for doc in docs])
    )
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert_same_rows(queries.token_counts(spark, small_dir), expected)
