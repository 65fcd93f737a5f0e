"""Tests that compare each built-in query with its reference SQL, where available."""

import pytest

from churnworks.catalog import get_builtin_queries
from churnworks.plain_sql import load_sql, statement_files
from tests.comparison import assert_matches_sql

QUERIES = get_builtin_queries()
QUERIES_WITH_SQL_FILES = [name for name in QUERIES if name in statement_files()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_FILES)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), load_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "gold_churn_predictions",
        "landing_file_audit",
        "point_in_time_features",
        "quality_suite",
    ],
)
def test_query_matches_sql_on_medium_dataset(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), load_sql(name), medium_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_events_ingest",
        "evaluate_model_versions",
        "feature_drift",
        "gold_churn_predictions",
        "land_raw_files",
        "linked_accounts",
        "orders_per_user_histogram",
        "stream_activity_sessions",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), load_sql(name), empty_dir)
