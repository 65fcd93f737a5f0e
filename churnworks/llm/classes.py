"""Duplicate clustering via connected components over pairs of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.components import connected_components
from churnworks.operators.joins import lookup_join
from churnworks.operators.salting import with_group_totals
from churnworks.sources.scratch import materialize

_PASSES_BY_ID = 4


def find_connected_components(
    edges: DataFrame, max_passes: int = _PASSES_BY_ID
) -> DataFrame:
    """Return (id, component) for each id connected to another in the two-column `edges`.

    Each component is labelled with its smallest id. Most edges between duplicates already point to
    that id, so merging each id with its smallest neighbour usually converges in one or two passes.
    Long chains that remain after `max_passes` fall back to randomised contraction, which takes a
    logarithmic number of passes on any graph.
    """
    src_col, dst_col = edges.columns
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )
    if edges.isEmpty():
        return edges.toDF("id", "component").limit(0)
    if max_passes == 0:
        agg_exprs = {"smallest": F.min("node")}
        components = with_group_totals(
            connected_components(edges), ["component"], agg_exprs, ["node"]
        )
        return components.select("node", "smallest").toDF("id", "component")

    leader_candidates = edges.select(F.explode(F.array("a", "b")).alias("id"), "a")
    leaders = leader_candidates.groupBy("id").agg(F.min("a").alias("leader"))
    # Deduplicate the many edges to a component's smallest id before shuffling by it, to limit skew.
    relabelled_edges = (
        edges.join(leaders.toDF("b", "of_b"), "b").select("a", "of_b").distinct()
    )
    contracted_edges = lookup_join(relabelled_edges, leaders.toDF("a", "of_a"), ["a"])
    leader_components = find_connected_components(
        contracted_edges.select("of_a", "of_b"), max_passes - 1
    )
    resolved_df = lookup_join(
        leaders, leader_components.toDF("leader", "component"), ["leader"], "left"
    )
    return resolved_df.select(
        "id", F.coalesce("component", "leader").alias("component")
    )
