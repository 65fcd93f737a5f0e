"""Test that unique texts are processed without being shuffled. The texts are random letters."""

import random
import string

import pytest

import corpus_pipeline
from churnworks.llm.queries import TOKENIZER_FILE
from churnworks.llm.repeated_units import remove_repeated_units
from churnworks.llm.secret_scan import scan_secrets
from churnworks.llm.token_counts import count_tokens
from churnworks.llm.tokenizing import Tokenizer
from churnworks.operators import joins
from churnworks.operators.frames import create_local_df
from churnworks.sources.scratch import materialize
from tests.event_log import recorded_tasks
from tests.records import settings

JOBS = {
    "tokens": lambda docs, folder: count_tokens(
        docs, Tokenizer(TOKENIZER_FILE), folder
    ),
    "secrets": scan_secrets,
    "repeats": lambda docs, _: remove_repeated_units(docs),
    "duplicates": lambda docs, folder: corpus_pipeline.drop_near_duplicates(
        folder.spark, docs, ""
    ),
}
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def texts():
    choices = random.Random(0).choices
    words = ["".join(choices(string.ascii_lowercase, k=20)) for _ in range(40_000)]
    unique_texts = [" ".join(words[start::40]) for start in range(40)]
    return [*unique_texts, unique_texts[0]]


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_shuffle_is_small_and_saturated_filter_preserves_results(
    spark, folder, monkeypatch, texts, job
):
    docs = materialize(
        create_local_df(spark, enumerate(texts), "doc_id long, text string")
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST), recorded_tasks(spark) as tasks:
        expected = sorted(job(docs, folder / "roomy").collect())
    assert sum(task.bytes_shuffled for task in tasks) < sum(map(len, texts)) / 3

    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    monkeypatch.setattr(joins, "_BITS_PER_KEY", 1)
    assert sorted(job(docs, folder / "overfull").collect()) == expected
