"""Data quality checks for the churn tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.layers.gold import FEATURE_TABLE
from churnworks.quality.rules import (
    AcceptedValues,
    ExistsIn,
    NotNull,
    TotalNotNegative,
    Unique,
)
from churnworks.quality.suite import Check

_USER_EXISTS_RULE = ExistsIn("silver_users", "user_id")

# Accepted values for categorical columns, keyed by (feed, column).
ACCEPTED_CODES = {
    ("users", "churn"): (0, 1),
    ("users", "gender"): (0, 1),
    ("users", "age_group"): tuple(range(11)),
    ("users", "canal"): ("WEBAPP", "MOBILE", "PHONE"),
    ("users", "country"): ("FR", "USA", "SPAIN"),
    ("events", "platform"): ("ios", "android", "other"),
    ("events", "action"): ("view", "log", "click"),
}

USER_ID_UNIQUE = Check("users_id_unique", "silver_users", "user_id", Unique())
ORDER_ID_UNIQUE = Check("orders_id_unique", "silver_orders", "order_id", Unique())
EVENT_ID_UNIQUE = Check("events_id_unique", "silver_events", "event_id", Unique())
USER_ID_NOT_NULL = Check("users_id_not_null", "silver_users", "user_id", NotNull())
ORDER_USER_EXISTS = Check(
    "orders_user_exists", "silver_orders", "user_id", _USER_EXISTS_RULE
)
EVENT_USER_EXISTS = Check(
    "events_user_exists", "silver_events", "user_id", _USER_EXISTS_RULE
)
TOTAL_NOT_NEGATIVE = Check(
    "orders_total_not_negative",
    "silver_orders",
    "amount",
    TotalNotNegative(per="user_id"),
    store_failures=True,
)
CODE_CHECKS = {
    (feed, name): Check(
        f"{feed}_{name}_accepted", f"silver_{feed}", name, AcceptedValues(codes)
    )
    for (feed, name), codes in ACCEPTED_CODES.items()
}

# Checks executed on every workflow run.
CORE_CHECKS = (
    USER_ID_UNIQUE,
    USER_ID_NOT_NULL,
    CODE_CHECKS["users", "churn"],
    ORDER_ID_UNIQUE,
    ORDER_USER_EXISTS,
    TOTAL_NOT_NEGATIVE,
)

# The core checks, plus the same rules for events, categorical columns and the feature table.
ALL_CHECKS = (
    *CORE_CHECKS,
    EVENT_ID_UNIQUE,
    EVENT_USER_EXISTS,
    *(check for check in CODE_CHECKS.values() if check not in CORE_CHECKS),
    Check("features_user_unique", FEATURE_TABLE, "user_id", Unique()),
    Check("features_user_not_null", FEATURE_TABLE, "user_id", NotNull()),
    Check("features_label_not_null", FEATURE_TABLE, "churn", NotNull()),
)


def find_invalid_codes(df: DataFrame, feed_name: str) -> DataFrame:
    """Count invalid values in all categorical columns of a feed in a single scan.

    Returns (feed, column_name, bad_value, row_count).
    """
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(~F.col(name).isin(*codes), F.col(name).cast("string")).alias(
                "bad_value"
            ),
        )
        for (feed, name), codes in ACCEPTED_CODES.items()
        if feed == feed_name
    ]
    invalid_df = df.select(
        F.lit(feed_name).alias("feed"), F.inline(F.array(*value_structs))
    ).dropna()
    return invalid_df.groupBy(invalid_df.columns).agg(F.count("*").alias("row_count"))
