"""Feed monitoring: column profiles, layer reconciliation, late-arriving data and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.times import DAY, epoch_seconds, parse_time
from churnworks.operators.frames import union_all
from churnworks.operators.percentiles import exact_percentiles
from churnworks.schemas import EVENTS, ORDERS, Feed
from churnworks.sources.scratch import materialize

LATE_AFTER_SECONDS = DAY


def profile_columns(feed: Feed, df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus total characters for string columns."""
    dtypes = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    string_cols = [
        (F.col(name) + 0.0 if dtypes[name] == "double" else F.col(name))
        .cast("string")
        .alias(name)
        for name in feed.columns
    ]
    unpivoted_df = df.select(F.lit(1).alias("row"), *string_cols).unpivot(
        "row", None, "column_name", "value"
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(feed.columns)).toDF(
        "column_name"
    )
    is_string = F.col("column_name").isin(
        [name for name in dtypes if dtypes[name] == "string"]
    )
    return (
        union_all([unpivoted_df, column_names_df])
        .groupBy(F.lit(feed.name).alias("feed"), "column_name")
        .agg(
            F.count("row").alias("row_count"),
            (F.count("row") - F.count("value")).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.when(is_string, F.zeroifnull(F.sum(F.length("value")))).alias(
                "total_chars"
            ),
        )
    )


def reconcile_layers(
    users_df: DataFrame, orders_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Summarize each silver table's rows, users and order amounts by gold inclusion status.

    Rows that don't reach gold are grouped by exclusion reason.
    """
    tagged_dfs = [
        users_df.select("user_id", F.lit(1).alias("users")),
        orders_df.select("user_id", F.lit(1).alias("orders"), "amount"),
        events_df.select("user_id", F.lit(1).alias("events")),
    ]
    feeds = ["users", "orders", "events"]
    user_totals_df = (
        union_all(tagged_dfs)
        .groupBy("user_id")
        .agg(
            *(F.count(feed).alias(feed) for feed in feeds),
            F.sum("amount").alias("amount"),
        )
    )
    gold_status = (
        F.when(F.col("user_id").isNull(), "no_user_id")
        .when(F.col("users") == 0, "unknown_user")
        .when(F.col("orders") == 0, "no_orders")
        .when(F.col("events") == 0, "no_events")
        .otherwise("in_gold")
    )
    return (
        user_totals_df.withColumn("fate", gold_status)
        .unpivot(["user_id", "fate", "amount"], feeds, "feed", "rows")
        .filter(F.col("rows") > 0)
        .groupBy("feed", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("user_id").alias("user_count"),
            F.sum(F.when(F.col("feed") == "orders", F.col("amount"))).alias(
                "total_amount"
            ),
        )
    )


def delivery_lateness(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return row counts and exact arrival lag percentiles per raw feed and landing date."""
    keys = ["feed", "landing_date"]
    lags_df = union_all(
        [_arrival_lags(ORDERS, orders_df), _arrival_lags(EVENTS, events_df)]
    )
    lag_counts_df = materialize(
        lags_df.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    )
    lag = F.col("value")
    conditions = {
        "undated_rows": lag.isNull(),
        "early_rows": lag < 0,
        "late_rows": lag > LATE_AFTER_SECONDS,
    }
    row_counts_df = lag_counts_df.groupBy(keys).agg(
        F.sum("rows").alias("row_count"),
        *(
            F.sum(F.when(cond, F.col("rows")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
    )
    percentiles_df = exact_percentiles(
        lag_counts_df.filter(lag.isNotNull()), keys, [50, 95]
    ).select(
        *keys,
        F.col("percentiles")[0].alias("median_lag"),
        F.col("percentiles")[1].alias("p95_lag"),
    )
    return row_counts_df.join(percentiles_df, keys, "left")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return non-null string column values whose fraction of all rows is at least `min_support`.

    The first pass uses a frequent-items sketch to find at most `2 / min_support` candidates per
    column, including every heavy hitter. The second pass counts the candidates and groups all other
    rows into one bucket, so most distinct values are never shuffled.
    """
    keys = ["column_name", "key_value"]
    # All sketches are merged in a single task, so keep the partition count close to the core count.
    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    freq_items_df = (
        df.coalesce(num_partitions)
        .freqItems(list(columns), min_support / 2)
        .toDF(*columns)
    )
    candidates_df = freq_items_df.unpivot([], list(columns), *keys).withColumn(
        keys[1], F.explode(keys[1])
    )
    lookup_df = materialize(candidates_df).withColumn("candidate", F.col("key_value"))
    counts_df = (
        df.unpivot([], list(columns), *keys)
        .join(F.broadcast(lookup_df), keys, "left")
        .groupBy("column_name", F.col("candidate").alias("key_value"))
        .agg(F.count("*").alias("row_estimate"))
    )
    support = F.col("row_estimate") / F.sum("row_estimate").over(
        Window.partitionBy("column_name")
    )
    is_heavy = F.col("key_value").isNotNull() & (support >= min_support)
    return (
        counts_df.withColumn("is_heavy", is_heavy).filter("is_heavy").drop("is_heavy")
    )


def _arrival_lags(feed: Feed, raw_df: DataFrame) -> DataFrame:
    lag = epoch_seconds(F.col("landed_at")) - epoch_seconds(
        parse_time(*feed.time_columns)
    )
    return raw_df.select(
        F.lit(feed.name).alias("feed"),
        F.col("landed_at").cast("date").alias("landing_date"),
        lag.alias("value"),
    )
