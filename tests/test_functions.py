"""Value-level tests for column expressions. Malformed input lines are synthetic."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnworks.functions import draws, times
from churnworks.functions.csv_lines import split_csv_line, parse_csv_record
from churnworks.functions.json_lines import parse_json_object, explode_json_fields
from churnworks.functions.numbers import truncate
from churnworks.functions.sql_text import sql_name, sql_string
from churnworks.functions.urls import extract_url_path, replace_url_host
from churnworks.operators.frames import create_local_df
from tests.comparison import assert_same_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over `value` maps each key of `cases` to its expected result."""

    def assert_expression_results(expression, cases, value_type="string"):
        input_df = create_local_df(spark, zip(cases), f"value {value_type}")
        results = [row[0] for row in input_df.select(expression).collect()]
        assert list(zip(cases, results)) == list(cases.items())

    return assert_expression_results


def test_parse_time_requires_exact_format_and_valid_timestamp(check):
    valid = {
        "02-29-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "03-09-2025 02:30:00": datetime(2025, 3, 9, 2, 30),
        "10-10-1582 00:00:00": datetime(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "02-29-2025 10:00:00",
        "13-01-2025 10:00:00",
        "03-01-2025 24:00:00",
    ]
    invalid += [
        "3-1-2025 10:00:00",
        "03-01-2025 10:00:00 ",
        "2025-03-01 10:00:00",
        "03-01-2025",
    ]
    check(times.parse_time("value"), valid | dict.fromkeys(invalid))


def test_timestamps_round_trip_through_epoch_seconds_across_dst(check):
    seconds = times.epoch_seconds(times.parse_time("value"))
    timestamps = [
        "03-09-2025 02:30:00",
        "11-02-2025 01:30:00",
        "12-31-1969 23:59:59",
        None,
    ]
    check(
        times.format_time(times.from_epoch_seconds(seconds)),
        dict(zip(timestamps, timestamps)),
    )


def test_truncate_rounds_toward_zero(check):
    cases = {43.7: 43, -0.4: 0, -43.7: -43, 2.0**31 - 0.5: 2**31 - 1}
    check(
        truncate("value"),
        cases | dict.fromkeys([2.0**31, math.nan, -math.inf, None]),
        "double",
    )


def test_parse_json_object_requires_single_object_matching_schema(check):
    valid = {
        '{"n": 2, "id": "\\u00e9", "other": []}': ("é", 2.0),
        ' {"id": {"a":1}} ': ('{"a":1}', None),
        '{"id": 75}': ("75", None),
        '{"ID": "x"}': (None, None),
    }
    invalid = ['{"n": "2"}', '{"n": NaN}', '{"id": "x"', "{} x", "{},{}"]
    invalid += ["[{}]", "null", "{'n':1}"]
    schema = StructType.fromDDL("id string, n double")
    check(parse_json_object(F.col("value"), schema), valid | dict.fromkeys(invalid))


def test_explode_json_fields_infers_types_and_keeps_last_duplicate_key(spark):
    cases = {
        '{"a":"1","b":1}': [("a", "string", "1"), ("b", "number", "1")],
        '{"a":1,"b":null,"a":true}': [("b", None, None), ("a", "boolean", "true")],
        '{"s":{"s":["\\"s"]}}': [("s", "object", '{"s":["\\"s"]}')],
        "{}": [],
        "[]": [],
    }
    fields_df = explode_json_fields(
        create_local_df(spark, zip(cases), "line string"), "line"
    )
    assert_same_rows(
        fields_df, [(line, *field) for line in cases for field in cases[line]]
    )


def test_parse_csv_record_requires_exact_field_count(spark):
    cases = {
        ' a ,"b,""c"""': (" a ", 'b,"c"'),
        '"",': (None, None),
        "back\\,slash": ("back\\", "slash"),
        "a": None,
        "a,b,": None,
        "," * 30_000: None,
    }
    lines_df = create_local_df(spark, zip(cases), "line string")
    split_df = lines_df.withColumn("cells", split_csv_line(F.col("line"), 2))
    assert (
        dict(split_df.select("line", parse_csv_record("cells", ["a", "b"])).collect())
        == cases
    )


def test_replace_url_host_rewrites_every_host_followed_by_slash(check):
    unchanged = ["HTTP://a.example/x", "https://a.example", "/relative", "", None]
    cases = {"http://a.example:80/x?to=https://b.example/y": "//$1/x?to=//$1/y"}
    check(
        replace_url_host(F.col("value"), "//$1/"),
        cases | dict(zip(unchanged, unchanged)),
    )


def test_extract_url_path_strips_host_query_and_fragment(check):
    cases = {
        "HTTPS://a.example/p?q=/x": "/p",
        "http://a.example?/x": "/",
        "cart#a": "cart",
    }
    check(extract_url_path(F.col("value")), cases | {"": "/", None: None})


def test_sql_quoting_preserves_literals_and_identifiers(spark):
    value = "it's ${spark.master} \\ `x`"
    name = "odd `name`"
    row = spark.sql(f"SELECT {sql_string(value)} AS {sql_name(name)}").first()
    assert row.asDict() == {name: value}


def test_random_draws_match_expected_distributions(spark):
    uniform = draws.uniform("a", "id")
    normal = draws.normal(3, 2, "b", "id")
    weighted_choice = draws.weighted_choice({"x": 3, None: 1}, uniform)
    stats_df = spark.range(50_000).select(
        F.avg(uniform),
        F.corr(uniform, draws.uniform("other", "id")),
        F.avg(normal),
        F.stddev(normal),
        F.count(weighted_choice) / F.count("*"),
        F.count_distinct(draws.choice("abc", uniform)),
    )
    assert tuple(stats_df.first()) == pytest.approx((0.5, 0, 3, 2, 0.75, 3), abs=0.03)


def test_generated_ids_are_distinct_uuids(spark):
    ids = {row[0] for row in spark.range(200).select(draws.uuid(0, "id")).collect()}
    assert len(ids) == 200
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", uuid) for uuid in ids
    )
