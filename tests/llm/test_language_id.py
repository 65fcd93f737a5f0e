"""Test language identification accuracy on held-out texts in synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from churnworks.llm import queries
from churnworks.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from churnworks.operators.frames import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    numbered,
    random_language_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_language_text(lang, 80, n))
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows += [
        (None, "unlabelled"),
        ("ka", None),
        ("no letters", "123"),
        *[rows[0]] * 5_000,
    ]
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, examples=20)


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(labelled, model):
    assert set(model.dictionaries) == set(SYLLABLES)
    assert all(
        2_000 < len(content) < 20 * 2_048 for content in model.dictionaries.values()
    )
    assert fit_language_model(labelled.distinct().repartition(5), examples=20) == model


@pytest.mark.parametrize("count", [8, 100, 50_000])
def test_classifies_unseen_texts_of_any_length_confidently(model, count):
    for language in SYLLABLES:
        predicted, margin = model.classify(
            random_language_text(language, count, "unseen").upper()
        )
        assert predicted == language and 0.1 < margin <= 1


def test_rejects_low_margin_predictions(spark, model):
    noise = "".join(random.Random(0).choices("bdfgjpqvwxy ", k=3000))
    prediction = identify_language(make_documents_df(spark, [noise]), model).first()
    assert prediction.rejected and prediction.lang_pred in SYLLABLES

    tied_model = LanguageModel(dict.fromkeys(["b", "a"], model.dictionaries["ka"]))
    result = identify_language(
        make_documents_df(spark, [random_language_text("ka", 50, 1)]), tied_model
    )
    assert_same_rows(result.drop("text"), [(0, "a", 0.0, True)])


def test_handles_edge_case_rows(spark, model):
    ru_text = random_language_text("ru", 30, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀 _"),
        (None, ru_text),
        (4, ru_text),
        (4, ru_text),
    ]
    result = identify_language(with_conflicting_columns(numbered(spark, rows)), model)
    assert_same_rows(
        result.select("doc_id", "lang_pred", "rejected"),
        [(n, "und", True) for n in (1, 2, 3)]
        + [(n, "ru", False) for n in (None, 4, 4)],
    )
    assert identify_language(make_documents_df(spark, []), model).isEmpty()


def test_fit_with_zero_one_or_too_many_languages(spark, labelled):
    assert fit_language_model(labelled.limit(0)).classify("word") == ("und", 0.0)
    assert fit_language_model(labelled.filter("lang = 'ka'")).classify("word") == (
        "ka",
        1.0,
    )
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
        )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    metrics = [
        F.expr("avg(int(lang_pred = lang))"),
        F.expr("avg(int(rejected))"),
        F.count("*"),
    ]
    accuracy, rejection_rate, count = held_out_df.agg(*metrics).first()
    assert (
        accuracy > 0.98
        and rejection_rate < 0.02
        and 0.25 < count / docs_df.count() < 0.42
    )
