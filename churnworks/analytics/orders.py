"""Reports on silver orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.numbers import integer_divide
from churnworks.operators.fanout import fan_out
from churnworks.sources.scratch import materialize


def explode_order_units(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item, with the unit price rounded to the nearest integer."""
    unit_price = F.round(F.try_divide("amount", "item_count")).try_cast("int")
    priced_orders = orders.select(
        "order_id", "user_id", "item_count", unit_price.alias("unit_price")
    )
    units = fan_out(priced_orders, "item_count", "unit_no")
    return units.select(
        "order_id", "user_id", F.col("unit_no").cast("int"), "unit_price"
    )


def orders_per_user_histogram(
    users: DataFrame, orders: DataFrame, num_bins: int = 30
) -> DataFrame:
    """Build an equal-width histogram of orders per customer, including empty bins."""
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("orders"))
    customers = (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(order_counts, "user_id", "left")
    )
    frequencies = materialize(
        customers.groupBy(F.zeroifnull("orders").alias("orders")).count()
    )
    num_distinct, min_orders, max_orders = frequencies.agg(
        F.count("*"), F.zeroifnull(F.min("orders")), F.zeroifnull(F.max("orders"))
    ).first()

    def bin_edge(edge_index: Column) -> Column:
        return min_orders + edge_index * (max_orders - min_orders) / num_bins

    bin_index = integer_divide(
        (F.col("orders") - min_orders) * num_bins,
        F.lit(max(max_orders - min_orders, 1)),
    )
    bin_counts = frequencies.groupBy(
        F.least(bin_index, F.lit(num_bins - 1)).alias("id")
    ).agg(F.sum("count").alias("users"))
    all_bins = users.sparkSession.range(
        0, num_bins if num_distinct else 0, numPartitions=1
    )
    return all_bins.join(bin_counts, "id", "left").select(
        (F.col("id") + 1).cast("int").alias("bin_no"),
        bin_edge(F.col("id")).alias("lower_edge"),
        bin_edge(F.col("id") + 1).alias("upper_edge"),
        F.zeroifnull("users").alias("user_count"),
    )


def compute_rolling_spend(orders: DataFrame) -> DataFrame:
    """Compute daily, rolling 30-day and cumulative spend per customer and order date."""
    daily_totals = (
        orders.dropna(subset=["user_id", "creation_date"])
        .groupBy("user_id", F.col("creation_date").cast("date").alias("order_date"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.zeroifnull("amount")).alias("day_amount"),
        )
    )
    # Window partitions stay small because each customer has at most one row per day.
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    window_30d = user_window.rangeBetween(-29, Window.currentRow)
    return daily_totals.withColumn("day_no", F.unix_date("order_date")).select(
        "user_id",
        "order_date",
        "day_amount",
        F.sum("orders").over(window_30d).alias("orders_30d"),
        F.sum("day_amount").over(window_30d).alias("amount_30d"),
        F.sum("day_amount").over(user_window).alias("amount_to_date"),
        (F.col("day_no") - F.lag("day_no").over(user_window)).alias(
            "days_since_previous"
        ),
    )
