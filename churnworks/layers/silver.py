"""Silver layer: typed and normalized feeds. Cleaning does not filter or deduplicate rows.

Values that fail to cast become null rather than failing the job; `quality.casts` captures them.
The cleaning logic is written as SQL expressions so that it can also be published as a view.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.numbers import truncate_sql
from churnworks.functions.sql_text import sql_name
from churnworks.functions.times import parse_time_sql, with_parsed_time
from churnworks.schemas import EVENTS, ORDERS, USERS, Feed

_CLEANING_EXPRESSIONS = {
    USERS: {
        "user_id": "id",
        "email": "sha1(email)",
        "creation_date": parse_time_sql("creation_date"),
        "last_activity_date": parse_time_sql("last_activity_date"),
        "firstname": "initcap(firstname)",
        "lastname": "initcap(lastname)",
        "address": "address",
        "canal": "canal",
        "country": "country",
        "gender": truncate_sql("gender"),
        "age_group": truncate_sql("age_group"),
        "churn": "CAST(churn AS INT)",
    },
    ORDERS: {
        "amount": truncate_sql("amount"),
        "order_id": "id",
        "user_id": "user_id",
        "item_count": truncate_sql("item_count"),
        "creation_date": parse_time_sql("transaction_date"),
    },
    EVENTS: {
        name: sql_name(name)
        for name in (
            "user_id",
            "session_id",
            "event_id",
            "date",
            "platform",
            "action",
            "url",
        )
    },
}


def table_name(feed: Feed) -> str:
    return f"silver_{feed.name}"


def columns(feed: Feed) -> list[str]:
    return list(_CLEANING_EXPRESSIONS[feed])


def clean(feed: Feed, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert a feed's records to the silver schema, appending the `keep` columns unchanged."""
    return records.selectExpr(*_build_select_expressions(feed), *map(sql_name, keep))


def clean_sql(feed: Feed, table: str) -> str:
    """Return a SELECT statement that applies the same logic as `clean` to `table`."""
    return f"SELECT {', '.join(_build_select_expressions(feed))} FROM {table}"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user_id and a valid date, adding the parsed date as `time`."""
    return with_parsed_time(events.filter("user_id IS NOT NULL"), "date").filter(
        "time IS NOT NULL"
    )


def latest_user_records(records: DataFrame) -> DataFrame:
    """Return the latest raw user record by `landed_at` for each non-null id.

    Ties go to the greatest record, compared column by column, so the result does not depend on
    row order. All values come from the same record.
    """
    value_cols = [name for name in USERS.columns if name != "id"]
    valid_df = records.filter(F.col("id").isNotNull())
    latest_df = valid_df.groupBy("id").agg(
        F.max(F.struct("landed_at", *value_cols)).alias("record")
    )
    return latest_df.select(
        "id", *(f"record.{name}" for name in [*value_cols, "landed_at"])
    )


def current_users(records: DataFrame) -> DataFrame:
    """Return one silver row per user, built from that user's latest record."""
    return clean(USERS, latest_user_records(records))


def _build_select_expressions(feed: Feed) -> list[str]:
    return [
        f"{expr} AS {sql_name(name)}"
        for name, expr in _CLEANING_EXPRESSIONS[feed].items()
    ]
