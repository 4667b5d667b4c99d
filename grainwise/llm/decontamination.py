"""Detect benchmark contamination in training documents.

A sliding window of roughly an item's length moves over every document one word at a time, and each window
is fingerprinted with SimHash. A multi-index over four 16-bit blocks returns every item window within the
Hamming radius. Each candidate aligns an item with a passage and is verified by exact weighted shingle similarity.

Window sizes are quantised so that consecutive sizes (from 4 up) differ by at most 25%. An item is indexed by all
its windows of the largest size that fits, so a verbatim copy always matches at distance zero, and the cost per
word depends on the number of window sizes, not on the number of distinct item lengths.

No radius catches every edited copy, so a second search uses an inverted shingle index. The shingles a passage
shares with an item give an upper bound on their similarity, and a passage is verified if that bound reaches the
threshold and exceeds the best score so far. The result equals a brute-force comparison of all items and passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from grainwise.llm.identity import DOCUMENT_FIELD, document, wrap_with_document_key
from grainwise.llm.tasks import (
    BatchColumns,
    sizes_to_bounds,
    map_texts,
    positions_in_runs,
    split_by_size,
    select_texts,
)
from grainwise.llm.words import HashedWords, hash_alphanumeric_words
from grainwise.operators.joins import lookup
from grainwise.operators.sieve import split_by_bloom_filter
from grainwise.session import materialize, create_literal_df

# SimHash bit counts are stored as uint8, so a larger window would overflow them.
MAX_WINDOW_SIZE = 255

_NUM_BLOCKS = 4
_WINDOWS_AT_ONCE = 1 << 13
_COMPARED_AT_ONCE = 1 << 18
_PREFILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = f"{DOCUMENT_FIELD}, item_id bigint, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    Attributes:
        shingle_words: shingle length in words. An item with fewer words has no shingles and matches nothing.
        min_similarity: minimum weighted Jaccard similarity between the two shingle multisets. Shingles are
            weighted by the byte length of their words, so a run of short, common words contributes little.
        min_line_words: lines of an item with at least this many words are also searched separately. A question
            is often quoted without its answer, and line dedup may have removed the middle of a copy.
        radius: maximum Hamming distance between window fingerprints in the SimHash search. It does not
            affect the result.
        block_chars: how many characters of benchmark text are indexed and broadcast at once. A larger benchmark
            takes one pass over the documents per block, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 8
    radius: int = 7
    block_chars: int = 4_000_000


DEFAULT_MATCH_CONFIG = MatchConfig()


def window_size(item_words: int) -> int:
    """Round an item's word count down to a supported window size: 1, ..., 8, 10, 12, 14, 16, 20, 24, ..."""
    capped_words = min(item_words, MAX_WINDOW_SIZE)
    dropped_bits = max(capped_words.bit_length() - 3, 0)
    return capped_words >> dropped_bits << dropped_bits


def _bit_count_prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums of the hashes, packed eight counters per uint64. Carries cancel in window differences."""
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
    np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=prefix_sums[1:])
    return prefix_sums


def _window_fingerprints(prefix_sums: np.ndarray, size: int) -> np.ndarray:
    bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(np.uint8)
    return np.packbits(bit_counts > size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hash table for finding all stored fingerprints within a Hamming radius of a query.

    By the pigeonhole principle, a match is within a quarter of the radius in at least one of the four blocks,
    so each block's table indexes a fingerprint under every value in that smaller Hamming ball.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = block_values[
            np.bitwise_count(block_values) <= radius // _NUM_BLOCKS
        ]
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks).ravel()
        bucket_sizes = np.bincount(keys, minlength=_NUM_BLOCKS << 16)
        self._is_used = bucket_sizes > 0
        self._bounds = sizes_to_bounds(bucket_sizes).astype(np.int32)
        self._members = (np.argsort(keys) // (_NUM_BLOCKS * len(flip_masks))).astype(
            np.int32
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        """Return one key per block of each fingerprint: the 16-bit value with the block index in the high bits."""
        keys = fingerprints.view(np.uint16).astype(np.intp)
        for block in range(1, _NUM_BLOCKS):
            keys[block::_NUM_BLOCKS] += block << 16
        return keys

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of queries and of stored fingerprints within the radius. A pair appears once per matching block."""
        keys = self._keys(queries)
        hit_idx = np.flatnonzero(self._is_used.take(keys))
        keys = keys[hit_idx]
        starts = self._bounds.take(keys)
        sizes = self._bounds.take(keys + 1) - starts
        for chunk in split_by_size(sizes, _COMPARED_AT_ONCE):
            runs, offsets = positions_in_runs(sizes[chunk])
            query_idx = (hit_idx[chunk] // _NUM_BLOCKS).take(runs)
            stored_idx = self._members.take(starts[chunk].take(runs) + offsets)
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            match_idx = np.flatnonzero(distances <= self._radius)
            if len(match_idx):
                yield query_idx[match_idx], stored_idx[match_idx]


class _WeightedShingles:
    """The hash and weight of the shingle starting at each word position."""

    def __init__(self, words: HashedWords, length: int) -> None:
        num_shingles = max(len(words.hashes) - length + 1, 0)
        self._length = length
        self.hashes = np.zeros(num_shingles, np.uint64)
        self.weights = np.zeros(num_shingles, np.int64)
        for offset in range(length):
            self.hashes *= _HASH_MULTIPLIER
            self.hashes += words.hashes[offset : offset + num_shingles]
            self.weights += words.sizes[offset : offset + num_shingles]

    def of_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the span index, combined (span, shingle) hash and weight of every shingle in the given word spans."""
        span_idx, positions = self.places(starts, stops)
        return (
            span_idx,
            self.hashes[positions] * _HASH_MULTIPLIER + span_idx.astype(np.uint64),
            self.weights[positions],
        )

    def places(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and starting word position of every shingle in the given word spans."""
        span_idx, offsets = positions_in_runs(
            np.maximum(stops - starts - self._length + 1, 0)
        )
        return span_idx, offsets + starts[span_idx]


class _ShingleIndex:
    """Inverted index for finding every passage that shares enough shingles with an item to be a possible match."""

    def __init__(
        self, words: HashedWords, shingles: _WeightedShingles, config: MatchConfig
    ) -> None:
        self._matching = config
        item_idx, positions = shingles.places(words.bounds[:-1], words.bounds[1:])
        self._counts = np.bincount(item_idx)
        self._totals = np.bincount(item_idx, shingles.weights[positions])
        self._hashes, codes = np.unique(shingles.hashes[positions], return_inverse=True)
        self._items, self._codes = np.unique(np.stack([item_idx, codes]), axis=1)
        self._is_used = np.zeros(1 << _PREFILTER_BITS, bool)
        self._is_used[self._hashes >> (64 - _PREFILTER_BITS)] = True

    def _hits(
        self, shingles: _WeightedShingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and their shingles' positions in `shingles`, sorted by both. No item spans two chunks."""
        positions = np.flatnonzero(
            self._is_used[shingles.hashes >> (64 - _PREFILTER_BITS)]
        )
        codes = np.searchsorted(self._hashes, shingles.hashes[positions])
        is_indexed = self._hashes.take(codes, mode="clip") == shingles.hashes[positions]
        positions = positions[is_indexed][np.argsort(codes[is_indexed])]
        counts = np.bincount(codes[is_indexed], minlength=len(self._hashes))
        sizes = counts[self._codes]
        starts = sizes_to_bounds(counts)[self._codes]
        item_bounds = sizes_to_bounds(np.bincount(self._items))
        for item_chunk in split_by_size(
            np.diff(sizes_to_bounds(sizes)[item_bounds]), _COMPARED_AT_ONCE
        ):
            entry_chunk = slice(
                item_bounds[item_chunk.start], item_bounds[item_chunk.stop]
            )
            runs, offsets = positions_in_runs(sizes[entry_chunk])
            item_idx = self._items[entry_chunk][runs]
            hit_positions = positions[starts[entry_chunk][runs] + offsets]
            order = np.lexsort([hit_positions, item_idx])
            yield item_idx[order], hit_positions[order]

    def search(
        self, words: HashedWords, shingles: _WeightedShingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate rows of (text index, item index, start position) with an upper bound on each similarity."""
        threshold = self._matching.min_similarity
        cum_weights = sizes_to_bounds(shingles.weights)
        for item_idx, positions in self._hits(shingles):
            text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
            text_ends = words.bounds[text_idx + 1] - self._matching.shingle_words + 1
            counts = self._counts[item_idx]
            item_weights = self._totals[item_idx]
            key_offsets = item_idx * len(words.hashes)
            keys = key_offsets + positions
            cum_hit_weights = sizes_to_bounds(shingles.weights[positions])
            max_overlap = (
                cum_hit_weights[
                    np.searchsorted(
                        keys, key_offsets + np.minimum(positions + counts, text_ends)
                    )
                ]
                - cum_hit_weights[:-1]
            )
            anchors = np.flatnonzero(
                (positions < text_ends) & (max_overlap / item_weights >= threshold)
            )

            # Each passage is anchored at its first hit. A passage that extends beyond its text is clipped.
            has_prev_hit = (np.diff(item_idx, prepend=-1) == 0) & (
                np.diff(text_idx, prepend=-1) == 0
            )
            num_starts = np.where(
                has_prev_hit, np.minimum(np.diff(positions, prepend=0), counts), counts
            )[anchors]
            for chunk in split_by_size(num_starts, _COMPARED_AT_ONCE):
                runs, shifts = positions_in_runs(num_starts[chunk])
                hits = anchors[chunk][runs]
                starts = positions[hits] - shifts
                stops = np.minimum(starts + counts[hits], text_ends[hits])
                overlap = np.minimum(
                    cum_hit_weights[np.searchsorted(keys, key_offsets[hits] + stops)]
                    - cum_hit_weights[hits],
                    item_weights[hits],
                )
                passage_weights = (
                    cum_weights[stops]
                    - cum_weights[np.maximum(starts, words.bounds[text_idx[hits]])]
                )
                upper_bounds = overlap / (
                    item_weights[hits] + passage_weights - overlap
                )
                yield np.column_stack([text_idx[hits], item_idx[hits], starts])[
                    upper_bounds >= threshold
                ], upper_bounds[upper_bounds >= threshold]


def _weighted_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the weighted Jaccard similarity of corresponding spans. Both inputs come from `_WeightedShingles.of_spans`."""
    span_idx, keys, weights = map(np.concatenate, zip(left, right, strict=True))
    _, first_idx, codes = np.unique(keys, return_index=True, return_inverse=True)
    total_weights = np.bincount(codes, weights)
    left_weights = np.bincount(codes[: len(left[0])], left[2], len(total_weights))
    intersection = np.bincount(
        span_idx[first_idx], np.minimum(left_weights, total_weights - left_weights)
    )
    return intersection / (np.bincount(span_idx, weights) - intersection)


class BenchmarkIndex:
    """Search index over a block of benchmark items, with one `HammingIndex` per window size.

    Each long line of an item is also indexed as a separate item.
    """

    def __init__(self, texts: Sequence[str], config: MatchConfig) -> None:
        self._matching = config
        item_texts = pa.array(texts, pa.string())
        lines = pc.split_pattern(item_texts, "\n")
        parent_idx = lines.value_parent_indices().to_numpy()
        is_long = (
            hash_alphanumeric_words(lines.flatten()).counts >= config.min_line_words
        )
        should_index = is_long & (lines.value_lengths().to_numpy()[parent_idx] > 1)
        self._owners = np.concatenate(
            [np.arange(len(item_texts)), parent_idx[should_index]]
        )
        self._words = words = hash_alphanumeric_words(
            pa.concat_arrays([item_texts, lines.flatten().filter(should_index)])
        )
        self._shingles = _WeightedShingles(words, config.shingle_words)
        self._by_shingle = _ShingleIndex(words, self._shingles, config)
        windows_by_size = defaultdict(list)
        for item, (start, stop) in enumerate(
            zip(words.bounds, words.bounds[1:], strict=False)
        ):
            if stop - start >= config.shingle_words:
                size = window_size(int(stop - start))
                fingerprints = _window_fingerprints(
                    _bit_count_prefix_sums(words.hashes[start:stop]), size
                )
                windows_by_size[size].append(
                    (
                        fingerprints,
                        np.full(len(fingerprints), item),
                        np.arange(len(fingerprints)),
                    )
                )
        self._by_size = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_idx, offsets = map(
                np.concatenate, zip(*windows, strict=True)
            )
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_idx,
                offsets,
            )

    def _candidates(self, words: HashedWords) -> Iterator[np.ndarray]:
        """Yield candidate rows of (text index, item index, start position) for windows within the Hamming radius."""
        for batch_start in range(0, len(words.hashes), _WINDOWS_AT_ONCE):
            prefix_sums = _bit_count_prefix_sums(
                words.hashes[
                    batch_start : batch_start + _WINDOWS_AT_ONCE + MAX_WINDOW_SIZE
                ]
            )
            batch_candidates = []
            for size, (index, item_idx, offsets) in self._by_size.items():
                for window_idx, stored_idx in index.search(
                    _window_fingerprints(prefix_sums[: _WINDOWS_AT_ONCE + size], size)
                ):
                    starts = batch_start + window_idx
                    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
                    candidates = np.column_stack(
                        [text_idx, item_idx[stored_idx], starts - offsets[stored_idx]]
                    )
                    batch_candidates.append(
                        candidates[starts + size <= words.bounds[text_idx + 1]]
                    )
            if batch_candidates:
                candidates = np.unique(np.concatenate(batch_candidates), axis=0)
                yield from (
                    candidates[chunk]
                    for chunk in split_by_size(
                        self._words.counts[candidates[:, 1]], _COMPARED_AT_ONCE
                    )
                )

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """Return the best passage similarity for each matching (text index, item index) pair."""
        words = hash_alphanumeric_words(texts)
        shingles = _WeightedShingles(words, self._matching.shingle_words)
        best_scores: dict[tuple[int, int], float] = {}

        def verify_candidates(candidates: np.ndarray) -> None:
            text_idx, item_idx, starts = candidates.T
            item_starts = self._words.bounds[item_idx]
            item_stops = self._words.bounds[item_idx + 1]
            passages = np.clip(
                [starts, starts + item_stops - item_starts],
                words.bounds[text_idx],
                words.bounds[text_idx + 1],
            )
            similarities = _weighted_jaccard(
                self._shingles.of_spans(item_starts, item_stops),
                shingles.of_spans(*passages),
            )
            for hit in np.flatnonzero(similarities >= self._matching.min_similarity):
                pair = int(text_idx[hit]), int(self._owners[item_idx[hit]])
                best_scores[pair] = max(
                    float(similarities[hit]), best_scores.get(pair, 0)
                )

        for candidates in self._candidates(words):
            verify_candidates(candidates)
        for candidates, upper_bounds in self._by_shingle.search(words, shingles):
            order = np.argsort(-upper_bounds)
            candidates, upper_bounds = candidates[order], upper_bounds[order]
            for chunk in split_by_size(
                self._words.counts[candidates[:, 1]], _COMPARED_AT_ONCE
            ):
                pairs = zip(
                    candidates[chunk, 0].tolist(),
                    self._owners[candidates[chunk, 1]].tolist(),
                    strict=True,
                )
                can_improve = upper_bounds[chunk] > [
                    best_scores.get(pair, 0) for pair in pairs
                ]
                if can_improve.any():
                    verify_candidates(candidates[chunk][can_improve])
        return best_scores


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    items_df = (
        benchmark.filter(col("text") != "")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    block, num_chars = [], 0
    for item in items_df.toLocalIterator():
        if block and num_chars + len(item.text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text)
    if block:
        yield block


def _find_block_matches(
    texts_df: DataFrame, items: list[Row], config: MatchConfig
) -> DataFrame:
    item_ids = pa.array([item.item_id for item in items], pa.int64())
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        (BenchmarkIndex([item.text for item in items], config), item_ids)
    )

    def match_batch(batch: pa.RecordBatch) -> BatchColumns:
        index, ids = broadcast_index.value
        scores = index.matches(batch["text"])
        row_idx, item_idx = np.array(list(scores), np.int64).reshape(-1, 2).T
        return (
            batch["document"].take(row_idx),
            ids.take(item_idx),
            list(scores.values()),
        )

    matches_df = materialize(map_texts(texts_df, match_batch, _MATCHES_SCHEMA))
    broadcast_index.destroy()
    return matches_df


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts_df = select_texts(docs, document())
    block_matches = (
        _find_block_matches(texts_df, items, config)
        for items in _iter_item_blocks(benchmark, config.block_chars)
    )
    matches_df = reduce(
        DataFrame.union,
        block_matches,
        create_literal_df(docs.sparkSession, [], _MATCHES_SCHEMA),
    ).distinct()
    best_match = F.min(
        struct((-col("similarity")).alias("distance"), "item_id", "similarity")
    )
    return matches_df.groupBy("document").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Flag each row of `docs` whose `text` contains an item from `benchmark` (`item_id`, `text`).

    Matching one long line of an item is enough; see `MatchConfig`. Case, punctuation and whitespace are ignored.
    Null and empty texts, on either side, match nothing. Items are deduplicated by text, keeping the smallest id.
    Duplicate rows and rows with a null `doc_id` are checked like any other.

    Returns:
        `doc_id`, `contaminated`, `n_items`, and the `item_id` and `similarity` of the best match (ties go to
        the smaller id), which are null for a clean document.
    """
    doc_keys_df = docs.select("doc_id", document())
    return lookup(
        doc_keys_df, _find_best_matches(docs, benchmark, config), "document", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, preserving all columns."""
    contaminated_df = _find_best_matches(docs, benchmark, config).select("document")
    candidates_df, clean_df = split_by_bloom_filter(
        wrap_with_document_key(docs), contaminated_df, "document"
    )
    return clean_df.unionByName(
        candidates_df.join(contaminated_df, "document", "left_anti")
    ).select("row.*")
