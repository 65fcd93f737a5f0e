"""Test the corpus pipeline stages on seeded cases. The texts and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnworks.llm.queries import read_table
from churnworks.operators.frames import create_local_df
from churnworks.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    random_language_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NULL_TEXT, EMPTY, DIGITS, COPY, NEAR_COPY, LEAK, SECRET, LONG = range(100, 108)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    benchmark_text = random_language_text("ze", 15, "item")
    benchmark_df = create_local_df(
        spark, [(1, benchmark_text), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [
        (n, random_language_text(lang, 150, n), lang)
        for n, lang in enumerate(["ka", "ze"] * 15)
    ]
    seeded_texts = {
        NULL_TEXT: None,
        EMPTY: "",
        DIGITS: "1 2 3",
        COPY: clean_rows[0][1],
        NEAR_COPY: f"{clean_rows[1][1]} zer",
        LEAK: f"{random_language_text('ze', 90, 'leak')} {benchmark_text}",
        SECRET: f"{random_language_text('ka', 90, 'secret')} password=made-up",
        LONG: random_language_text("ka", 100_000, "long"),
        None: random_language_text("ka", 90, "no id"),
    }
    rows = [
        *clean_rows,
        clean_rows[5],
        *((n, text, None) for n, text in seeded_texts.items()),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    )

    dropped_ids_by_stage = {
        "language_id": {NULL_TEXT, EMPTY, DIGITS},
        "near_dedup": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
        "secret_scan": set(),
    }
    expected = [
        (*row, None, None, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = [row for row in expected if row[0] not in dropped_ids_by_stage[name]]
        if name == "near_dedup":
            expected = list(set(expected))
        if name == "secret_scan":
            redacted_text = seeded_texts[SECRET].replace(
                "password=made-up", "[REDACTED]"
            )
            redacted_row = (SECRET, redacted_text, None, None, len(redacted_text))
            expected = [
                (*redacted_row, *row[5:]) if row[0] == SECRET else row
                for row in expected
            ]
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(docs, expected)

    packed_df = pack(spark, docs, str(tmp_path)).filter("piece = 0")
    assert_same_rows(packed_df.select("doc_id"), [row[:1] for row in expected])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, small_dir, name, stage):
    assert stage(spark, create_local_df(spark, [], SCHEMA), small_dir).isEmpty(), name


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, small_dir, name, stage):
    docs = create_local_df(
        spark, [(1, None, None, None, None), (2, "", "", "", 0)], SCHEMA
    )
    result_df = stage(spark, with_conflicting_columns(docs), small_dir)
    assert_same_rows(result_df.select("doc_id"), [(1,), (2,)])


def test_full_pipeline_keeps_most_documents(spark, small_dir):
    retained_count = (
        corpus_pipeline.run(spark, small_dir).agg(F.count_distinct("doc_id")).first()[0]
    )
    assert 0.8 < retained_count / read_table(spark, small_dir, "documents").count() < 1
