"""Tests for total and distinct row counts."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from churnworks.operators.counting import count_rows
from churnworks.operators.frames import create_local_df
from churnworks.sources.scratch import materialize
from tests.event_log import recorded_tasks


def test_distinct_count_handles_hash_collisions(spark):
    # Nulls leave the hash unchanged, so the first two rows collide.
    records = [
        ("a", None),
        (None, "a"),
        (None, "a"),
        (None, None),
        (None, None),
        ("A", ""),
    ]
    df = create_local_df(spark, records, "one string, other string")
    assert tuple(count_rows(df).first()) == (6, 4)
    assert tuple(count_rows(df.limit(0)).first()) == (0, 0)


def test_unique_rows_are_not_shuffled(spark):
    wide_df = spark.range(20_100).selectExpr(
        *(f"sha2(string(id % 20000), {n})" for n in (256, 512))
    )
    df = materialize(wide_df.toDF("short", "long"))
    with recorded_tasks(spark) as tasks:
        assert tuple(count_rows(df).first()) == (20_100, 20_000)
    assert sum(task.bytes_shuffled for task in tasks) < 20_100 * (64 + 128) / 5


@pytest.mark.parametrize(
    "value, wanted, expected",
    [
        ("id", "true", (600, 600)),
        ("id % 300", "true", (600, 300)),
        ("if(id % 3 = 0, 0, id)", "true", (600, 401)),
        ("if(id % 2 = 0, NULL, '')", "true", (600, 2)),
        ("id", "value = 'absent'", (0, 0)),
    ],
)
def test_counts_duplicates_and_nulls_across_files(spark, value, wanted, expected):
    df = materialize(
        spark.range(600, numPartitions=4).selectExpr(f"string({value}) AS value")
    )
    counts_df = count_rows(df.filter(wanted))
    assert counts_df.dtypes == [("row_count", "bigint"), ("distinct_rows", "bigint")]
    assert counts_df.collect() == [expected]


@pytest.mark.parametrize("copies, passes", [(0, 1), (10, 2)])
def test_row_count_needs_no_extra_scan(spark, copies, passes):
    row_count = 5_000 + copies
    df = materialize(spark.range(row_count).selectExpr("string(id % 5000) AS value"))
    with recorded_tasks(spark) as tasks:
        assert count_rows(df).collect() == [(row_count, 5_000)]
    # The aggregate has one row per duplicate hash plus one for the total, and is read twice.
    assert sum(task.rows_read for task in tasks) <= passes * row_count + 2 * (
        copies + 1
    )


def test_counting_keeps_session_serializable(spark):
    # A fitted model serializes its SparkSession into tasks, so counting must keep it serializable.
    df = spark.range(10).selectExpr("id", "id % 2 AS label")
    assert count_rows(df).collect() == [(10, 10)]
    train_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(df)
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 10
    )
