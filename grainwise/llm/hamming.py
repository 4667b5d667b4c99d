"""Cluster 64-bit fingerprints by Hamming distance, given that every pair within the radius shares a bucket."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from grainwise.llm.components import connected_components, with_component_root
from grainwise.operators.joins import lookup
from grainwise.operators.sieve import split_by_bloom_filter
from grainwise.operators.skew import HotKeyDetector
from grainwise.session import (
    discard_materialized,
    materialize,
    materialize_with_aggregate,
    release_shuffles,
)

# A bucket is hot if more than this many nodes are outside its leader's component and have no compact sketch.
_HOT_BUCKET_MIN_OUTSIDERS = 32
# Approximate members per block of a hot bucket, and the maximum number of tasks its blocks are spread over.
_BLOCK_MEMBERS, _CROWD_PARTS = 32, 64


class PairFilter(NamedTuple):
    """A prefilter that prunes candidate pairs before they are shuffled or stored. It must not reject a true edge.

    Attributes:
        notes: a compact sketch (`note`) per `node`. Nodes missing from this table get a null sketch.
        passes: a predicate comparing `node` and `note` with `other` and `other_note`.
        crowd_notes: like `notes`, but with larger sketches that are only worth their cost in hot buckets.
        crowd_passes: a SQL predicate on the structs `one` and `other`, each with a `node` and its larger `note`.
    """

    notes: DataFrame
    passes: Column
    crowd_notes: DataFrame
    crowd_passes: str


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed integer, matching Spark's bigint."""
    return bits - (bits >> 63 << 64)


def segment_masks(num_segments: int) -> list[int]:
    """Return bit masks that split 64 bits into `num_segments` segments of nearly equal width."""
    return [
        (1 << 64 * (segment + 1) // num_segments) - (1 << 64 * segment // num_segments)
        for segment in range(num_segments)
    ]


def within_hamming_radius(left_col: str, right_col: str, radius: int) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col))) <= radius


def find_hamming_components(
    entries_df: DataFrame,
    radius: int,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs_df: pairs_df,
    consistent_leaders: bool = False,
    pair_filter: PairFilter | None = None,
    has_probes: bool = True,
) -> DataFrame:
    """Return the similarity graph's components, in `connected_components` format, without enumerating every edge.

    Two nodes are connected if their entries share a bucket in which at least one of them is stored, their
    fingerprints differ in at most `radius` bits, and `verify` keeps the pair.

    Every entry is first compared with its bucket's leader. This resolves single-member buckets and merges
    most of any large near-duplicate cluster in linear time. Only entries still outside their leader's
    component are then compared with the rest of the bucket, and only edges between different components
    are emitted. Bucket sizes are not capped, and both joins split hot buckets to handle skew.

    Args:
        entries_df: `bucket`, `node`, `fingerprint`, and `stored`, which is false for probe-only entries.
        verify: filters candidate pairs by their `node` and `other` columns.
        consistent_leaders: whether buckets with the same members get the same leader, leaving fewer pairs to verify.
        pair_filter: applied to the pairs among the rest of a bucket, which can be quadratic in number.
        has_probes: false if every entry is stored. The leader comparison then also resolves two-member buckets.
    """
    leader_hash = xxhash64("node") if consistent_leaders else xxhash64("bucket", "node")
    member = struct(leader_hash.alias("lot"), "node", "fingerprint")
    buckets_df = (
        entries_df.filter("stored")
        .groupBy("bucket")
        .agg(F.min(member).alias("first"), count("*").alias("members"))
    )
    leaders_df = buckets_df.select(
        "bucket",
        col("first.node").alias("other"),
        col("first.fingerprint").alias("other_fingerprint"),
        "members",
    )
    needs_pairwise = col("members") > (1 if has_probes else 2)
    is_near_leader = within_hamming_radius("fingerprint", "other_fingerprint", radius)
    # Force a sort-merge join: Spark estimates exploded rows at their source's size and would broadcast them via the driver.
    with_leader_df = lookup(entries_df, leaders_df.hint("merge"), "bucket").filter(
        col("node") != col("other")
    )
    candidates_df = materialize(with_leader_df.filter(needs_pairwise | is_near_leader))
    components_df = connected_components(
        verify(candidates_df.filter(is_near_leader).select("node", "other")).select(
            "node", "other"
        )
    )

    unresolved_df = candidates_df.filter(needs_pairwise)
    detector = HotKeyDetector(unresolved_df, "node", "other")
    labelled_df = with_component_root(
        with_component_root(unresolved_df, components_df, "other", "leading", detector),
        components_df,
        "node",
        "group",
        detector,
    )
    is_outside = (col("group") != col("leading")).alias("outside")
    labelled_df = labelled_df.select(
        "bucket", "members", "stored", "node", "fingerprint", "group", is_outside
    )
    labelled_df = materialize(
        lookup(labelled_df, pair_filter.notes, "node", "left", probe=detector)
        if pair_filter
        else labelled_df
    )
    discard_materialized(candidates_df)
    release_shuffles(entries_df.sparkSession)
    if pair_filter and not has_probes:
        pairs_df = _find_filtered_pairs(labelled_df, radius, pair_filter)
    else:
        pairs_df = _find_cross_group_pairs(labelled_df, radius, pair_filter, has_probes)
    cross_edges_df, num_edges = materialize_with_aggregate(
        verify(pairs_df).select("group", "other_group").distinct(), count("*")
    )
    discard_materialized(labelled_df)
    return (
        _merge_components(components_df, cross_edges_df) if num_edges else components_df
    )


def _merge_components(components_df: DataFrame, cross_edges_df: DataFrame) -> DataFrame:
    """Merge components whose roots are joined by an edge, rerunning `connected_components` on those roots only."""
    merged_roots_df = connected_components(cross_edges_df)
    return materialize(
        merged_roots_df.union(
            with_component_root(components_df, merged_roots_df, "root", "least").select(
                "node", "least"
            )
        )
    )


def _find_cross_group_pairs(
    labelled_df: DataFrame,
    radius: int,
    pair_filter: PairFilter | None,
    has_probes: bool,
) -> DataFrame:
    # A stored entry joins with both stored entries and probes in its bucket; a probe joins only with stored entries.
    stored_join_keys = when(col("stored"), lit([True, False])).otherwise(lit([True]))
    outside_df = labelled_df.filter("outside").select(
        "bucket",
        explode(stored_join_keys).alias("stored") if has_probes else "stored",
        col("node").alias("other"),
        col("fingerprint").alias("other_fingerprint"),
        col("group").alias("other_group"),
        *([col("note").alias("other_note")] if pair_filter else []),
    )
    is_canonical_order = ~col("outside") | (col("group") < col("other_group"))
    is_candidate = (
        within_hamming_radius("fingerprint", "other_fingerprint", radius)
        & is_canonical_order
    )
    pairs_df = lookup(labelled_df, outside_df.hint("merge"), ["bucket", "stored"])
    return pairs_df.filter(
        is_candidate & pair_filter.passes if pair_filter else is_candidate
    ).select("node", "other", "group", "other_group")


def _find_filtered_pairs(
    labelled_df: DataFrame, radius: int, pair_filter: PairFilter
) -> DataFrame:
    """Find pairs of stored entries like `_find_cross_group_pairs`, but filter hot buckets with the larger sketches."""
    missing_sketch_counts_df = (
        labelled_df.filter(col("outside") & col("note").isNull())
        .groupBy("bucket")
        .count()
    )
    hot_buckets_df = missing_sketch_counts_df.filter(
        col("count") > _HOT_BUCKET_MIN_OUTSIDERS
    ).select("bucket")
    hot_buckets_df, num_hot_buckets = materialize_with_aggregate(
        hot_buckets_df, count("*")
    )
    if not num_hot_buckets:
        return _find_cross_group_pairs(labelled_df, radius, pair_filter, False)
    detector = HotKeyDetector(labelled_df, "bucket")
    hot_df, cold_df = (
        lookup(labelled_df, hot_buckets_df, "bucket", how, probe=detector)
        for how in ("left_semi", "left_anti")
    )
    return _find_cross_group_pairs(cold_df, radius, pair_filter, False).union(
        _find_hot_bucket_pairs(hot_df, radius, pair_filter)
    )


def _find_hot_bucket_pairs(
    labelled_df: DataFrame, radius: int, pair_filter: PairFilter
) -> DataFrame:
    """Materialize the pairs that pass the filter. Blocks are filtered before exploding, so rejected pairs never become rows."""
    sketches_df = split_by_bloom_filter(pair_filter.crowd_notes, labelled_df, "node")[0]
    # Nodes that share one hot bucket tend to share many, so skip a pair if its fingerprints were equal in an earlier one.
    node_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    memberships = collect_list(struct("bucket", "fingerprint")).over(node_window)
    earlier_hashes = transform(
        F.filter("seats", lambda entry: entry.bucket < col("bucket")),
        lambda entry: xxhash64(entry),
    )
    member = struct(
        "node",
        "fingerprint",
        "group",
        "outside",
        "note",
        earlier_hashes.alias("earlier"),
    ).alias("member")
    members_df = (
        labelled_df.drop("note")
        .join(sketches_df.hint("merge"), "node", "left")
        .withColumn("seats", memberships)
    )
    members_df = materialize(
        members_df.select(
            "bucket", ceil(col("members") / _BLOCK_MEMBERS).alias("blocks"), member
        )
    )

    block_id = pmod(xxhash64("member.node"), "blocks").alias("number")
    blocks_df = members_df.groupBy("bucket", block_id).agg(
        collect_list("member").alias("block")
    )
    blocks_df = blocks_df.withColumn("part", col("number") % _CROWD_PARTS)
    all_salts = explode(sequence(lit(0), least("blocks", lit(_CROWD_PARTS)) - 1)).alias(
        "part"
    )
    outside_df = members_df.filter("member.outside").select(
        "bucket", all_salts, col("member").alias("other")
    )
    matching_members = expr(
        f"""filter(block, one -> (NOT one.outside OR one.group < other.group)
        AND bit_count(one.fingerprint ^ other.fingerprint) <= {radius}
        AND NOT arrays_overlap(one.earlier, other.earlier)
        AND {pair_filter.crowd_passes})"""
    )
    pairs_df = blocks_df.join(outside_df.hint("merge"), ["bucket", "part"]).select(
        explode(matching_members).alias("one"), "other"
    )
    pairs_df = materialize(
        pairs_df.selectExpr(
            "one.node", "other.node AS other", "one.group", "other.group AS other_group"
        )
    )
    discard_materialized(members_df)
    return pairs_df
