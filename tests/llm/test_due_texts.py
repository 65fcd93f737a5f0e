"""Test the selection of pending texts for a cache or ledger."""

import pytest
from pyspark.sql import functions as F

from churnworks.llm.due_texts import select_pending_texts, select_representatives
from churnworks.operators import joins
from churnworks.operators.frames import create_local_df
from tests.comparison import assert_same_rows

SCHEMA = "digest long, fingerprint long, text string"


@pytest.mark.parametrize(
    "filter_words", [1, 8, 2**20], ids=["overfull", "crowded", "roomy"]
)
def test_selects_one_text_per_pending_digest(spark, monkeypatch, filter_words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    unique_rows = [(n, n, f"text {n}") for n in range(300)]
    duplicates = unique_rows[:30] * 3
    variants = [(n, 1000 + n, f"text {n}") for n in range(20, 60)]
    collisions = [(500 + n, n, f"text {500 + n}") for n in range(50, 90)]
    rows = unique_rows + duplicates + variants + collisions
    df = create_local_df(spark, rows, SCHEMA)
    pending_df = select_representatives(df, "digest").filter("digest % 3 > 0")

    result = select_pending_texts(df, df.drop("text"), pending_df, "digest").select(
        "digest", "text"
    )
    assert_same_rows(
        result, list({(digest, text) for digest, _, text in rows if digest % 3})
    )


def test_joins_pending_columns_when_may_stay_is_false(spark):
    df = create_local_df(spark, [(1, 1, "one"), (2, 2, None)], SCHEMA)
    pending_df = select_representatives(df, "digest").withColumn(
        "task", F.col("digest") * 10
    )

    result = select_pending_texts(
        df, df.drop("text"), pending_df, "digest", may_stay="task = 10"
    )
    assert_same_rows(result.select("text", "task"), [("one", None), (None, 20)])


def test_returns_empty_when_nothing_is_pending(spark):
    df = create_local_df(spark, [(1, 1, "one")], SCHEMA)
    assert select_pending_texts(
        df, df, select_representatives(df, "digest").limit(0), "digest"
    ).isEmpty()
