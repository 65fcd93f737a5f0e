"""Buffering of orders until their late-arriving user record is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.ordering import nulls_last
from churnworks.operators.frames import cached, union_all
from churnworks.operators.joins import bloom_semi_join, skew_lookup_join, with_keys_of
from churnworks.sources.commits import BatchName
from churnworks.sources.folders import Folder
from churnworks.sources.tables import COMPACT_EVERY, Table
from churnworks.streaming.runner import run_available_now

_ORDER_COLUMNS = ["order_id", "user_id", "order_landed_at"]
_USER_KEYS = ["user_id"]


def release_orders(users: DataFrame, orders: DataFrame, folder: Folder) -> DataFrame:
    """Return each raw order that has a user_id as 'released' with the user's first country, or 'waiting'.

    Both streams must be ordered by `landed_at`. User records with the latest `landed_at` may
    continue into the next micro-batch and change a country, so those users are staged in
    `recent_users` until a later delivery moves them to `settled_users`.

    Orders without a settled user are appended to `held`, with no timeout. An order is appended to
    `released` exactly once, in the batch where both it and its settled user are available; orders
    of staged users are already reported as released. Each batch therefore writes only its own rows
    and the held orders that it releases.
    """
    settled_table = Table(folder / "settled_users")
    recent_table = Table(folder / "recent_users")
    released_table = Table(folder / "released")
    held_table = Table(folder / "held")

    def write_batch(batch_df: DataFrame, batch_id: BatchName) -> None:
        if recent_table.has(batch_id):
            return
        is_order = F.col("order_landed_at").isNotNull()
        with cached(
            _new_customers(batch_df.filter(~is_order), recent_table, settled_table)
        ) as new_users:
            first_seen = F.col("sighting.landed_at")
            is_settled = first_seen < new_users.select(F.max(first_seen)).scalar()
            settled_table.append(new_users.filter(is_settled), batch_id)
            pending = batch_df.filter(is_order).select(_ORDER_COLUMNS)
            if held_table.exists():
                pending = pending.union(
                    with_keys_of(
                        held_table.read(),
                        settled_table.read_batch(batch_id),
                        _USER_KEYS,
                    )
                )
            user_lookup = bloom_semi_join(settled_table.read(), pending, _USER_KEYS)
            with cached(
                _with_release_status(
                    skew_lookup_join(pending, user_lookup, _USER_KEYS, "left")
                )
            ) as enriched:
                released_table.append(enriched.filter("status = 'released'"), batch_id)
                held_table.append(
                    enriched.filter("status = 'waiting'").select(_ORDER_COLUMNS),
                    batch_id,
                )
            # Overwrite the recent users last, because the writes above read from that table.
            recent_table.replace(new_users.filter(~is_settled), batch_id)
        for table in (settled_table, released_table, held_table):
            table.compact(least_commits=COMPACT_EVERY)

    user_record = nulls_last(landed_at=F.col("landed_at"), country=F.col("country"))
    streams = [
        users.select(F.col("id").alias("user_id"), user_record.alias("sighting")),
        orders.select("id", "user_id", "landed_at").toDF(*_ORDER_COLUMNS),
    ]
    run_available_now(
        union_all(streams).filter(F.col("user_id").isNotNull()),
        folder,
        write_batch,
        cache=True,
    )
    settled_keys = settled_table.read().select("user_id", F.lit(True).alias("is_freed"))
    held_orders = skew_lookup_join(
        held_table.read(),
        union_all([settled_keys, recent_table.read()]),
        _USER_KEYS,
        "left",
    )
    return released_table.read().unionByName(
        _with_release_status(held_orders.filter("is_freed IS NULL"))
    )


def _new_customers(
    user_records: DataFrame, recent_table: Table, settled_table: Table
) -> DataFrame:
    """Return the earliest record of each user who is not yet in `settled_table`."""
    candidates = user_records.select("user_id", "sighting")
    if recent_table.exists():
        candidates = candidates.union(recent_table.read())
    first_records = candidates.groupBy("user_id").agg(
        F.min("sighting").alias("sighting")
    )
    if not settled_table.exists():
        return first_records
    return first_records.join(
        bloom_semi_join(settled_table.read(), candidates, _USER_KEYS),
        _USER_KEYS,
        "anti",
    )


def _with_release_status(orders: DataFrame) -> DataFrame:
    first_seen = F.col("sighting.landed_at")
    has_user_record = first_seen.isNotNull()
    return orders.select(
        *_ORDER_COLUMNS,
        F.when(has_user_record, "released").otherwise("waiting").alias("status"),
        F.when(has_user_record, F.greatest("order_landed_at", first_seen)).alias(
            "released_at"
        ),
        F.col("sighting.country").alias("country"),
    )
