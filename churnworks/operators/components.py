"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.joins import lookup_join
from churnworks.sources.scratch import IterativeMaterializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node by an edge (a, b).

    Each component is identified by one of its nodes. In each iteration, every node is mapped to
    the node with the lowest hash among itself and its neighbours, and the contracted graph feeds
    the next iteration. The graph shrinks by a constant factor each time, so the iteration count is
    logarithmic in component size regardless of topology, and the total work is linear.
    """
    materializer = IterativeMaterializer()
    leader_maps = []
    active_edges = materializer.replace(_distinct_edges(edges, "a", "b"))
    while not active_edges.isEmpty():
        leaders = materialize(_select_leaders(active_edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        with_leader_a = lookup_join(active_edges, leaders.toDF("a", "leader_a"), ["a"])
        with_leaders = lookup_join(with_leader_a, leaders.toDF("b", "leader_b"), ["b"])
        active_edges = materializer.replace(
            _distinct_edges(with_leaders, "leader_a", "leader_b")
        )

    components = (leader_maps.pop() if leader_maps else active_edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_maps):
        merged = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _distinct_edges(edges: DataFrame, endpoint: str, other: str) -> DataFrame:
    sorted_endpoints = F.least(endpoint, other).alias("a"), F.greatest(
        endpoint, other
    ).alias("b")
    return (
        edges.filter(F.col(endpoint) != F.col(other))
        .select(*sorted_endpoints)
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    min_endpoint = F.least(rank_key("a"), rank_key("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
