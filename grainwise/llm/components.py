"""Connected components of a graph held in a DataFrame, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, when

from grainwise.operators.joins import lookup
from grainwise.operators.skew import HotKeyDetector
from grainwise.session import discard_materialized, materialize_with_aggregate

_EDGES_PER_FILE = 1_000_000


def _orient_edge(one: Column, other: Column) -> list[Column]:
    return [greatest(one, other).alias("node"), least(one, other).alias("root")]


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked `node` but the least of its component, that least node as its `root`.

    `links` has two columns of one orderable type, without nulls. In each pass a node takes its least
    neighbour as its parent. The link to the parent jumps on to the grandparent, and every other link
    moves to the parents of its ends, until only stars are left. Chains halve with each pass. A node with
    very many links is only ever aggregated or joined with salt, and every pass is written down.
    """
    one, other = (links[name] for name in links.columns)
    links = links.filter(one != other).select(*_orient_edge(one, other)).distinct()
    stored, count = materialize_with_aggregate(links, F.count("*"))
    links, moved = stored, count > 0
    while moved:
        parents = links.groupBy("node").agg(F.min("root").alias("parent"))
        probe = HotKeyDetector(links, "node", "root")
        ends = lookup(links, parents, "node", probe=probe)
        ends = lookup(
            ends, parents.toDF("root", "grandparent"), "root", "left", probe=probe
        )
        is_to_parent = col("root") == col("parent")
        near_end = when(is_to_parent, col("node")).otherwise(col("parent"))
        far_end = coalesce("grandparent", "root")
        has_moved = ~is_to_parent | col("grandparent").isNotNull()
        # A link whose ends meet becomes a loop, which is kept just long enough to be counted as a move.
        following = (
            ends.groupBy(*_orient_edge(near_end, far_end))
            .agg(F.max(has_moved).alias("moved"))
            .coalesce(1 + count // _EDGES_PER_FILE)
        )
        following, (count, moved) = materialize_with_aggregate(
            following, struct(F.count("*"), F.max("moved"))
        )
        discard_materialized(stored)
        stored, links = following, following.filter(col("node") != col("root")).select(
            "node", "root"
        )
    return links


def with_component_root(
    rows: DataFrame,
    components: DataFrame,
    node: str,
    name: str,
    probe: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Add, as `name`, the root of each row's `node`, which is the node itself if `components` lacks it."""
    rooted = lookup(rows, components.toDF(node, name), node, "left", probe=probe)
    return rooted.withColumn(name, coalesce(name, node))
