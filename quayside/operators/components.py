"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the smallest hash, which removes a constant
fraction of the nodes regardless of graph topology. Long chains therefore take a logarithmic number
of iterations, each over less data than the previous one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.storage.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: itself or a neighbour, whichever has the lowest seeded hash."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("id")
        )

    min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("offer")
    candidates = edges.select(min_endpoint, F.explode(F.array("a", "b")).alias("node"))
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    return (
        joined.filter(F.col("leader_a") != F.col("leader_b"))
        .select(F.least("leader_a", "leader_b"), F.greatest("leader_a", "leader_b"))
        .toDF("a", "b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, which holds pairs of non-null ids.

    A component's id is that of one of its nodes. Iterations are materialized to avoid recomputation.
    """
    edges = materialize(edges.toDF("a", "b"), "edges")
    leader_maps = []
    for seed in count():
        leader_maps.append(materialize(_select_leaders(edges, seed), "leaders"))
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "edges")
        if edges.isEmpty():
            break

    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        merged = leaders.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
