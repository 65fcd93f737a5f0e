"""Entity resolution for accounts that belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.components import connected_components
from churnworks.operators.joins import skew_lookup_join
from churnworks.sources.scratch import materialize

PLACEHOLDER_EMAIL_SUFFIX = ".invalid"


def link_accounts(raw_users: DataFrame) -> DataFrame:
    """Group the ids of raw user records that share an email or address, directly or transitively.

    Returns one row per id, with the group's minimum id as `group_id` and its size as `group_size`.
    """
    valid_users = raw_users.filter(F.col("id").isNotNull())
    components = materialize(connected_components(_build_contact_edges(valid_users)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users = skew_lookup_join(
        components, groups, ["component"]
    ).withColumnRenamed("node", "id")
    return (
        valid_users.select("id")
        .distinct()
        .join(linked_users, "id", "left")
        .select(
            F.col("id").alias("user_id"),
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_contact_edges(raw_users: DataFrame) -> DataFrame:
    """Build edges connecting each user to the minimum id that shares their email or address."""
    normalized_cols = [
        F.lower(F.trim(name)).alias(name) for name in ("email", "address")
    ]
    details = raw_users.select("id", *normalized_cols).unpivot(
        "id", None, "kind", "detail"
    )
    is_placeholder = (F.col("kind") == "email") & F.col("detail").endswith(
        PLACEHOLDER_EMAIL_SUFFIX
    )
    valid_details = details.filter((F.col("detail") != "") & ~is_placeholder)
    shared_details = (
        valid_details.groupBy("detail", "kind")
        .agg(F.min("id").alias("a"), F.max("id").alias("largest"))
        .filter(F.col("a") != F.col("largest"))
    )
    return skew_lookup_join(valid_details, shared_details, ["detail", "kind"]).select(
        "a", F.col("id").alias("b")
    )
