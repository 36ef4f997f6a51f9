"""Graph reachability over edge lists, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits the cost
of a lost executor to one iteration. Its output is deleted once the next iteration is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from waybill.workspace import materialize, release


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return each non-root `node` with its `component`, the smallest node it is connected to.

    Roots (the smallest node of a component) and isolated nodes have no row; they map to themselves.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never add edges or collect a node's adjacency list.
    """
    edges = links.filter(col(left) != col(right)).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "edges")
        release(prev_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Rebalance after the aggregation so that AQE can split skewed (hub) keys in the next join.
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return min_neighbours.hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def follow_chains(links: DataFrame, source: str, target: str) -> DataFrame:
    """Return `node`, `chain_end` and `hops` for each node with a target, including self-loops.

    Each node must have at most one target. A chain ends at a node without one; if it enters a
    cycle, `chain_end` and `hops` are null. Pointer jumping doubles the distance each iteration.
    """
    state = links.filter(col(target).isNotNull()).select(
        col(source).alias("node"),
        col(target).alias("reached"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    # Any unresolved chain that terminates contains a node that resolves in the next iteration. So
    # once an iteration resolves nothing, all remaining chains lead into cycles.
    state = materialize(_jump_pointers(state), "chains")
    prev_resolved = 0
    num_resolved = state.filter("ended").count()
    while num_resolved > prev_resolved:
        prev_state = state
        state = materialize(_jump_pointers(state), "chains")
        release(prev_state)
        prev_resolved = num_resolved
        num_resolved = state.filter("ended").count()
    return state.select(
        "node",
        when(col("ended"), col("reached")).alias("chain_end"),
        when(col("ended"), col("hops")).alias("hops"),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its successor's pointer. Resolved chains skip the join."""
    successors = state.toDF("reached", "next_reached", "next_hops", "next_ended")
    advanced = (
        state.filter(~col("ended"))
        .join(successors, "reached", "left")
        .select(
            "node",
            coalesce("next_reached", "reached").alias("reached"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
    )
    return advanced.unionByName(state.filter("ended"))
