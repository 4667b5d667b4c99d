"""Traverse a self-referencing table to any depth.

Both traversals use pointer doubling: each iteration joins every node to its furthest known ancestor and
merges in that ancestor's results, so a chain of depth d takes about log2(d) iterations. Cycles and
missing parents are supported. Keys must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    when,
)

from grainwise.operators.joins import lookup
from grainwise.session import discard_materialized, materialize_with_aggregate

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"


def _join_next_ancestor(active_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add an `up` struct holding the row of `nodes` that `next` references, or null if there is none."""
    ancestors = nodes.selectExpr("node AS next", "struct(*) AS up")
    return lookup(active_nodes, ancestors, "next", "left")


def resolve_ancestry(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each node's `state` and `chain`: the node followed by its distinct existing ancestors, nearest first.

    The state is 'rooted' if the chain ends at a node without a parent, 'broken' if it references a
    missing node, and 'loop' if it enters a cycle.
    """
    node, parent = col(key), col(parent_key)
    current_df = nodes.select(
        node.alias("node"),
        parent.alias("next"),
        array(node).alias("chain"),
        when(parent.isNull(), ROOTED).alias("state"),
    )
    is_unresolved = col("state").isNull()
    chain = coalesce(array_union("chain", "up.chain"), "chain")
    state = coalesce(
        when(col("up").isNull(), BROKEN),
        col("up.state"),
        when(array_contains(chain, col("up.next")), LOOP),
    )
    while True:
        updated_df = _join_next_ancestor(
            current_df.filter(is_unresolved), current_df
        ).select("node", "up.next", chain.alias("chain"), state.alias("state"))
        next_df, unresolved_count = materialize_with_aggregate(
            current_df.filter(~is_unresolved).union(updated_df), count_if(is_unresolved)
        )
        discard_materialized(current_df)
        current_df = next_df
        if not unresolved_count:
            return current_df.select(col("node").alias(key), "state", "chain")


def propagate_distance(
    nodes: DataFrame, key: str, parent_key: str, distance_col: str
) -> DataFrame:
    """Propagate distances down the hierarchy, so that a node's distance is at most its parent's plus one.

    Nodes other than the source nodes start with a null distance. Returns every node's key and final distance.
    """
    current_df = nodes.select(key, parent_key, distance_col).toDF(
        "node", "next", "distance"
    )
    hops = 1
    while True:
        min_distance_sql = f"least(distance, up.distance + {hops}) AS distance"
        updated_df = _join_next_ancestor(current_df, current_df).selectExpr(
            "node", "up.next", min_distance_sql
        )
        next_df, max_distance = materialize_with_aggregate(
            updated_df, F.max("distance")
        )
        discard_materialized(current_df)
        current_df, hops = next_df, 2 * hops
        # If propagation were incomplete, some node would by now be `hops - 1` steps from its source.
        if max_distance is None or max_distance < hops - 1:
            return current_df.select("node", "distance").toDF(key, distance_col)
