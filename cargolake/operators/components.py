"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into a neighbour chosen by a reseeded hash, shrinking the graph by
a constant factor regardless of topology. A chain of n nodes therefore takes about log n iterations,
each on less data than the last, whereas label propagation would take n.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) labels for an undirected edge list (``a``, ``b``).

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(raw_edges)
    contractions = []
    while not edges.isEmpty():
        leaders = with_known_size(_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = _normalize_edges(_contract_edges(edges, leaders))
    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for leaders in reversed(contractions):
        leader_labels = labels.toDF("leader", "final")
        joined = lookup_join(leaders, leader_labels, "leader", "left", spread_by="node")
        labels = with_known_size(
            joined.select("node", coalesce("final", "leader").alias("to"))
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    ordered = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("candidate", "draw").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    a_mapped = lookup_join(
        edges, leaders.toDF("a", "new_a"), "a", "inner", spread_by="b"
    )
    both_mapped = lookup_join(
        a_mapped,
        leaders.toDF("b", "new_b"),
        "b",
        "inner",
        spread_by="a",
        keys_from=edges,
    )
    return both_mapped.select(col("new_a").alias("a"), col("new_b").alias("b"))
