"""Test that a small batch's shuffle and write volume does not grow with history size."""

import pytest
from pyspark.sql import functions as F

from churnworks.incremental.features import IncrementalFeatures
from churnworks.incremental.history import UserHistory
from churnworks.incremental.upserts import CurrentOrders, CurrentUsers
from churnworks.layers import silver
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from churnworks.streaming.sessions import track_inactivity
from churnworks.streaming.waiting_orders import release_orders
from tests.event_log import recorded_tasks
from tests.records import parse_time, raw, settings, text

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
}


def make_feed_batch(spark, feed, customer_ids, day):
    """Build one record per customer. Every other order references a nonexistent customer."""
    timestamps = dict.fromkeys(feed.time_columns, text(day))
    template_df = raw(spark, feed, {**timestamps, "landed_at": parse_time(day)})
    id_col = F.explode(
        F.sequence(F.lit(customer_ids.start), F.lit(customer_ids.stop - 1))
    )
    user_expr = "if(n % 2 = 0, n, -n)" if feed == ORDERS else "n"
    key_cols = {
        feed.id_column: F.expr("string(n)"),
        feed.user_column: F.expr(f"string({user_expr})"),
    }
    return template_df.withColumn("n", id_col).withColumns(key_cols).drop("n")


def as_stream(df, folder):
    df.write.parquet(folder.path, mode="append")
    return folder.spark.readStream.schema(df.schema).parquet(folder.path)


BATCH_JOBS = {
    "users": lambda feed_dfs, folder, batch_id: CurrentUsers(folder).apply(
        feed_dfs[USERS], batch_id
    ),
    "orders": lambda feed_dfs, folder, batch_id: CurrentOrders(folder).apply(
        feed_dfs[ORDERS], batch_id
    ),
    "history": lambda feed_dfs, folder, batch_id: UserHistory(folder).apply(
        feed_dfs[USERS], batch_id
    ),
    "features": lambda feed_dfs, folder, batch_id: IncrementalFeatures(folder).apply(
        *(silver.clean(feed, feed_dfs[feed]) for feed in FEEDS), batch_id
    ),
    "waiting_orders": lambda feed_dfs, folder, _: release_orders(
        as_stream(feed_dfs[USERS], folder / "users"),
        as_stream(feed_dfs[ORDERS], folder / "orders"),
        folder,
    ),
    "alerts": lambda feed_dfs, folder, _: track_inactivity(
        as_stream(feed_dfs[EVENTS], folder / "events"), folder
    ),
}


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_cost_is_independent_of_history_size(spark, folder, job):
    # Activity periods are evicted from streaming state two batches after they expire.
    low_traffic_days = ["04-01", "04-02"] if job == "alerts" else ["04-01"]

    def measure_batch_cost(history_size):
        def run_batch(customer_ids, day, batch_id):
            feed_dfs = {
                feed: make_feed_batch(spark, feed, customer_ids, day) for feed in FEEDS
            }
            BATCH_JOBS[job](feed_dfs, folder / str(history_size), batch_id)

        run_batch(range(10, history_size), "01-01", 0)
        for batch_id, day in enumerate(low_traffic_days, 1):
            run_batch(range(batch_id, batch_id + 1), day, batch_id)
        with recorded_tasks(spark) as tasks:
            run_batch(range(5, 15), "04-03", 9)
        return sum(task.rows_shuffled + task.rows_written for task in tasks)

    with settings(spark, NO_BROADCAST_CONF):
        short_history_cost = measure_batch_cost(50)
        long_history_cost = measure_batch_cost(5_000)
    assert 0 < long_history_cost <= short_history_cost + 50
