"""Tests for query plans and hot-key skew, with broadcasts and partition coalescing disabled."""

import re

import pytest
from pyspark.sql import functions as F

from churnworks.analytics.pages import page_moves
from churnworks.catalog import get_builtin_queries
from churnworks.layers import gold, labels, silver
from churnworks.layers.derived import Layers
from churnworks.operators import joins, running
from churnworks.operators.joins import lookup_join
from churnworks.operators.salting import salted_lookup_join, with_group_totals
from churnworks.plain_sql import load_sql
from churnworks.quality.rules import ExistsIn
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from tests.comparison import assert_matches_sql
from tests.event_log import recorded_tasks
from tests.records import settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(running, "LARGE_KEY_ROWS", 50)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "activity_before_orders",
        "check_relationships",
        "customer_timeline",
        "page_churn_rates",
        "phone_campaign_call_list",
        "view_click_order_funnel",
    ],
)
def test_reports_match_sql_and_use_distributed_plans(spark, awkward_dir, plan_of, name):
    result_df = get_builtin_queries()[name](spark, awkward_dir)
    assert_matches_sql(result_df, load_sql(name), awkward_dir)
    assert not re.search(
        "Cartesian|Broadcast|EvalPython|SinglePartition", plan_of(result_df)
    )


def test_page_transitions_are_counted_across_slices_of_skewed_session(
    spark, awkward_dir
):
    expected_sql = f"""
        SELECT page AS state, next_page AS next_state,
               if(next_page IS NULL, order_follows::INTEGER, NULL) AS outcome,
               count(*) AS move_count
        FROM ({load_sql("page_moves")}) GROUP BY ALL"""
    layers = Layers(spark, awkward_dir)
    assert_matches_sql(
        page_moves(layers.silver_orders, layers.silver_events),
        expected_sql,
        awkward_dir,
    )


def test_features_plan_prunes_unused_event_columns(spark, small_dir, plan_of):
    plan = plan_of(Layers(spark, small_dir).features)
    scans = re.findall(
        r"raw_events.*\nPushedFilters: (.*)\nReadSchema: struct<(.*)>", plan
    )
    assert [
        (filters, columns.replace(":string", "")) for filters, columns in scans
    ] == [
        ("[IsNotNull(user_id)]", "user_id,event_id,platform,date"),
        ("[IsNotNull(user_id)]", "user_id,session_id"),
    ]
    assert "landed_at" not in plan


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


HOT_KEY_JOBS = {
    "features": lambda raw: gold.compute_churn_features(
        *(silver.clean(feed, raw[feed]) for feed in FEEDS)
    ),
    "labels": lambda raw: labels.with_churn_percent(*raw.values()),
    "orphans": lambda raw: ExistsIn("users", "id").failures(
        raw[EVENTS], "user_id", lambda _: raw[USERS].filter("id LIKE '1%'")
    ),
    "salted": lambda raw: salted_lookup_join(
        raw[EVENTS], raw[ORDERS].select("user_id").distinct(), ["user_id"], ["event_id"]
    ),
    "totals": lambda raw: with_group_totals(
        raw[ORDERS], ["user_id"], {"n": F.count("*")}, ["id"]
    ),
}


@pytest.mark.parametrize("job", HOT_KEY_JOBS)
def test_hot_and_null_keys_do_not_cause_task_skew(spark, job):
    def make_skewed_df(feed):
        id_exprs = {feed.id_column: "string(id)"}
        id_exprs[feed.user_column] = (
            "elt(int(id % 3) + 1, 'shared', string(NULL), string(id))"
        )
        columns = (
            F.expr(id_exprs.get(f.name, "NULL")).cast(f.dataType) for f in feed.schema
        )
        return (
            spark.range(0, 30_000, numPartitions=16)
            .select(*columns)
            .toDF(*feed.columns)
        )

    no_skew_join_conf = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_skew_join_conf), recorded_tasks(spark) as tasks:
        result_df = HOT_KEY_JOBS[job]({feed: make_skewed_df(feed) for feed in FEEDS})
        result_df.write.format("noop").mode("append").save()
    assert 0 < max(task.rows_received for task in tasks) < 30_000 / 8


def test_range_partitioning_splits_duplicate_keys(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    slice_sizes_df = running.with_range_slices(df, ["key"]).groupBy("slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 5
