"""Detect near-duplicate documents with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, each the key of one hash table. Two fingerprints within the radius must
be within a much smaller radius in at least one segment. The search therefore enumerates a small Hamming ball
around each segment, probes those buckets for candidates, and verifies the full Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, lpad
from xxhash import xxh64_intdigest

from grainwise.llm.components import with_component_root
from grainwise.llm.hamming import (
    find_hamming_components,
    segment_masks,
    to_signed_int64,
)
from grainwise.llm.identity import DOCUMENT_FIELD, document, wrap_with_document_key
from grainwise.llm.tasks import BatchColumns, map_texts, select_texts
from grainwise.operators.joins import lookup
from grainwise.operators.sieve import split_by_bloom_filter
from grainwise.session import materialize, materialize_with_aggregate

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint zero.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    space_positions = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.append(space_positions[shingle_words - 1 :], len(normalized))
    starts = np.append(0, space_positions + 1)[: len(ends)]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(ends), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends), bitorder="little"), "little"
    )


def _segment_hamming_balls(
    num_segments: int, radius: int
) -> list[tuple[int, list[int]]]:
    """Return each segment's bit mask and the XOR masks that enumerate its Hamming ball.

    The per-segment radii, each plus one, sum to `radius + 1`. Fingerprints outside every ball therefore
    differ in more than `radius` bits.
    """
    balls = []
    for segment, mask in enumerate(segment_masks(num_segments)):
        bits = [1 << bit for bit in range(64) if mask >> bit & 1]
        distances = range((radius + num_segments - segment) // num_segments)
        balls.append(
            (
                mask,
                [
                    sum(flipped)
                    for distance in distances
                    for flipped in combinations(bits, distance)
                ],
            )
        )
    return balls


def choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Return the segment count with the lowest estimated cost. The choice affects performance only.

    Fewer segments mean more probes to shuffle, while more segments mean more false-positive candidates to compare.
    """
    comparisons_per_shuffled_row = 20

    def estimate_cost(num_segments: int) -> float:
        return sum(
            len(flip_masks)
            * (comparisons_per_shuffled_row + num_fingerprints / 2 ** mask.bit_count())
            for mask, flip_masks in _segment_hamming_balls(num_segments, radius)
        )

    return min(range(radius // 3 + 1, radius // 2 + 2), key=estimate_cost)


def _generate_probes(
    fingerprints_df: DataFrame, num_segments: int, radius: int
) -> DataFrame:
    probe_structs_sql = ", ".join(
        f"named_struct('mask', {to_signed_int64(mask)}L, 'flips', {to_signed_int64(flip_mask)}L)"
        for mask, flip_masks in _segment_hamming_balls(num_segments, radius)
        for flip_mask in flip_masks
    )
    # Hamming distance is symmetric, so only the larger of two segment values needs to probe for the smaller.
    return (
        fingerprints_df.selectExpr("fingerprint", f"inline(array({probe_structs_sql}))")
        .withColumn("bucket", expr("(fingerprint ^ flips) & mask"))
        .filter("bucket <= (fingerprint & mask)")
        .selectExpr(
            "bucket", "fingerprint AS node", "fingerprint", "flips = 0 AS stored"
        )
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int, num_segments: int | None = None
) -> DataFrame:
    """Return the `connected_components` of the `fingerprint` values, linking those within Hamming distance `radius`."""
    distinct_df, num_fingerprints = materialize_with_aggregate(
        fingerprints_df.select("fingerprint").distinct(), count("*")
    )
    return find_hamming_components(
        _generate_probes(
            distinct_df,
            num_segments or choose_segment_count(num_fingerprints, radius),
            radius,
        ),
        radius,
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `document` and `fingerprint`, with its group's smallest document key (`first`) and `component_id`."""

    def compute_fingerprints(batch: pa.RecordBatch) -> BatchColumns:
        fingerprints = [
            simhash(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return (
            batch["doc_id"],
            batch["document"],
            np.array(fingerprints, np.uint64).view(np.int64),
        )

    schema = f"doc_id bigint, {DOCUMENT_FIELD}, fingerprint bigint"
    fingerprints_df = materialize(
        map_texts(select_texts(docs, document()), compute_fingerprints, schema)
    )
    grouped_df = with_component_root(
        fingerprints_df,
        group_fingerprints(fingerprints_df, radius),
        "fingerprint",
        "group",
    )
    representatives_df = grouped_df.groupBy("group").agg(
        F.min("document").alias("first"), F.min("doc_id").alias("component_id")
    )
    return lookup(grouped_df, representatives_df, "group")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row of `docs`.

    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id` is the smallest
    `doc_id` in the connected component, or null if all its ids are null. Null text is treated as empty, and all
    texts with no words fall into one group. Duplicate input rows produce duplicate output rows.
    """
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate `docs` to one row per group from `find_near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest `doc_id` (nulls last). Exact duplicate rows are reduced to one.
    A Bloom filter lets the text of documents that are certain to be kept bypass the shuffle.
    """
    should_drop = (col("document") != col("first")).alias("goes")
    decisions_df = (
        _assign_duplicate_groups(docs, shingle_words, radius)
        .groupBy("document", should_drop)
        .count()
    )
    duplicates_df = materialize(decisions_df.filter("goes OR count > 1"))
    candidates_df, unaffected_df = split_by_bloom_filter(
        wrap_with_document_key(docs), duplicates_df, "document"
    )
    deduplicated_df = candidates_df.join(
        duplicates_df.filter("goes"), "document", "left_anti"
    ).dropDuplicates(["document"])
    return unaffected_df.unionByName(deduplicated_df).select("row.*")
