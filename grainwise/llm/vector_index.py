"""An inverted file (IVF) index for inner-product search with adaptive dimension sampling (after Gao and Long, 2023).

Unit vectors are randomly rotated, so the leading dimensions of a difference are an unbiased sample of all
its dimensions. A scan reads the dimensions in column blocks. After each block it tests the hypothesis that a
candidate is close enough to enter a query's top k, and prunes the candidate if the partial distance rejects it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_LIST = 32
_CALIBRATION_QUERIES = 256
_ROW_BATCH_SIZE = 2048
# Above this fraction of unpruned pairs, a dense matrix product over a block is cheaper than gathering them.
_DENSITY_THRESHOLD = 0.03
# Allows for float32 rounding error in distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, rescaling first to avoid overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: a rotation matrix, the centroid of each inverted list, and the number of lists to probe."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise vectors to unit length and apply the rotation."""
        return ((vectors / l2_norms(vectors)[:, None]) @ self.rotation).astype(
            np.float32
        )

    def home_lists(self, directions: np.ndarray) -> np.ndarray:
        batches = np.array_split(directions, 1 + len(directions) // _ROW_BATCH_SIZE)
        return np.concatenate(
            [(batch @ self.centres.T).argmax(axis=1) for batch in batches]
        )

    def nearest_lists(self, directions: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each direction, nearest first."""
        return np.argsort(-(directions @ self.centres.T), axis=1, kind="stable")[
            :, : self.probes
        ]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_vectors: int, k: int, recall: float
    ) -> VectorIndex:
        """Run k-means on a sample drawn from `num_vectors` vectors, and tune the probe count to reach `recall` at `k`."""
        rng = np.random.default_rng(0)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        num_lists = max(
            1, min(math.isqrt(num_vectors) // 4, len(sample) // _SAMPLES_PER_LIST)
        )
        directions = cls(rotation, np.empty(0), 0).directions(sample)
        unique_directions = np.unique(directions, axis=0)
        index = cls(rotation, rng.permutation(unique_directions)[:num_lists], num_lists)
        for _ in range(_KMEANS_ITERATIONS):
            sums = index.centres * np.float32(1e-3)
            np.add.at(sums, index.home_lists(unique_directions), unique_directions)
            index = replace(
                index, centres=sums / np.linalg.norm(sums, axis=1, keepdims=True)
            )

        # Deduplicate first: duplicates match each other in their own list, understating the probes other queries need.
        vectors = rng.permutation(np.unique(sample, axis=0))
        directions = index.directions(vectors)
        assignments = index.home_lists(directions)
        probe_ranks = index.nearest_lists(directions[:_CALIBRATION_QUERIES]).argsort(
            axis=1
        )
        effective_k = min(k, len(vectors) - 1)
        neighbour_ranks = [0]
        for query_index, list_ranks in enumerate(probe_ranks):
            scores = vectors @ vectors[query_index]
            scores[query_index] = -np.inf
            neighbour_ranks.extend(
                list_ranks[
                    assignments[np.argpartition(-scores, effective_k)[:effective_k]]
                ]
            )
        return replace(
            index, probes=1 + int(np.quantile(neighbour_ranks, recall, method="higher"))
        )


class VectorBatch(NamedTuple):
    """A batch of vectors with their ids, L2 norms, and rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, index: VectorIndex, block_width: int
    ) -> VectorBatch:
        directions = index.directions(vectors)
        blocks = np.split(
            directions, range(block_width, directions.shape[1], block_width), axis=1
        )
        return cls(
            ids, vectors, l2_norms(vectors), list(map(np.ascontiguousarray, blocks))
        )

    def part(self, rows: slice | np.ndarray) -> VectorBatch:
        return VectorBatch(
            self.ids[rows],
            self.originals[rows],
            self.lengths[rows],
            [block[rows] for block in self.blocks],
        )

    def contenders(self, k: int) -> VectorBatch:
        """Drop duplicate vectors that cannot appear in any query's top `k`.

        Duplicates have equal scores, so pruning cannot separate them. However, ties are broken by smaller id and a
        query excludes only its own id, so only the `k + 1` smallest ids of each vector can appear in a result.
        """
        vector_bytes = (
            np.ascontiguousarray(self.originals)
            .view(f"V{self.originals[0].nbytes}")
            .ravel()
        )
        vector_codes = np.unique(vector_bytes, return_inverse=True)[1]
        unique_pairs, pair_codes = np.unique(
            np.column_stack([vector_codes, self.ids]), axis=0, return_inverse=True
        )
        id_ranks = np.arange(len(unique_pairs)) - np.searchsorted(
            unique_pairs[:, 0], unique_pairs[:, 0]
        )
        return self.part(id_ranks[pair_codes.ravel()] <= k)


def prune_candidates(
    queries: VectorBatch, candidates: VectorBatch, thresholds: np.ndarray, sigmas: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) row indices that survive pruning. `thresholds` holds each query's minimum score.

    A score of at least `t` implies a squared distance between unit vectors of at most `2 - 2 t / (|q| |x|)`.
    The fraction of a squared distance in `scanned_dims` of `total_dims` random dimensions is beta-distributed.
    A pair is pruned when its partial distance is more than `sigmas` standard deviations above what the threshold allows.
    """
    with np.errstate(over="ignore"):
        min_cosine = (
            np.outer(thresholds / queries.lengths, 1 / candidates.lengths)
            .clip(-2, 2)
            .astype(np.float32)
        )
    max_sq_dist = 2 - 2 * min_cosine
    total_dims = queries.originals.shape[1]
    scanned_dims = 0
    partial_sq_dist = np.zeros_like(max_sq_dist)
    is_active = np.ones(max_sq_dist.shape, bool)
    pairs = None
    for query_block, candidate_block in zip(
        queries.blocks, candidates.blocks, strict=True
    ):
        scanned_dims += query_block.shape[1]
        relative_std = math.sqrt(
            (total_dims - scanned_dims) / (2 * scanned_dims * (total_dims + 2))
        )
        max_fraction = np.float32(
            min(1, scanned_dims / total_dims * (1 + sigmas * relative_std) ** 2)
        )
        if pairs is None:
            partial_sq_dist += (-2 * query_block) @ candidate_block.T
            partial_sq_dist += np.square(query_block).sum(axis=1)[:, None]
            partial_sq_dist += np.square(candidate_block).sum(axis=1)
            is_active &= (
                partial_sq_dist <= max_fraction * max_sq_dist + _ROUNDING_TOLERANCE
            )
            if np.count_nonzero(is_active) <= _DENSITY_THRESHOLD * is_active.size:
                pairs = np.nonzero(is_active)
                partial_sq_dist = partial_sq_dist[pairs]
                max_sq_dist = max_sq_dist[pairs]
        else:
            partial_sq_dist += np.square(
                query_block[pairs[0]] - candidate_block[pairs[1]]
            ).sum(axis=1)
            keep_mask = (
                partial_sq_dist <= max_fraction * max_sq_dist + _ROUNDING_TOLERANCE
            )
            pairs = (pairs[0][keep_mask], pairs[1][keep_mask])
            partial_sq_dist = partial_sq_dist[keep_mask]
            max_sq_dist = max_sq_dist[keep_mask]
    return np.nonzero(is_active) if pairs is None else pairs


def _exact_scores(
    queries: VectorBatch,
    candidates: VectorBatch,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    # Sum each pair independently so that identical vectors get identical scores regardless of their position.
    slices = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(query_rows), _ROW_BATCH_SIZE)
    ]
    scores = (
        (
            queries.originals[query_rows[chunk]]
            * candidates.originals[candidate_rows[chunk]]
        ).sum(axis=1)
        for chunk in slices
    )
    return np.concatenate([[], *scores])


def _iter_growing_slices(count: int, initial_size: int) -> Iterator[slice]:
    start = 0
    while start < count:
        stop = start + min(max(initial_size, 3 * start), _ROW_BATCH_SIZE)
        yield slice(start, stop)
        start = stop


def scan_top_k(
    queries: VectorBatch,
    candidates: VectorBatch,
    thresholds: np.ndarray,
    k: int,
    sigmas: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact scores for each query's top `k` candidates that meet its threshold.

    Once a query has `k` results, its threshold rises to the k-th best score, so later candidates are pruned sooner.
    """
    thresholds = thresholds.copy()
    query_rows = np.zeros(0, np.intp)
    candidate_ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for chunk in _iter_growing_slices(
        len(candidates.ids), _ROW_BATCH_SIZE if np.isfinite(thresholds).all() else 4 * k
    ):
        batch = candidates.part(chunk)
        new_query_rows, candidate_rows = prune_candidates(
            queries, batch, thresholds, sigmas
        )
        new_scores = _exact_scores(queries, batch, new_query_rows, candidate_rows)
        is_match = (new_scores >= thresholds[new_query_rows]) & (
            queries.ids[new_query_rows] != batch.ids[candidate_rows]
        )
        query_rows = np.append(query_rows, new_query_rows[is_match])
        scores = np.append(scores, new_scores[is_match])
        candidate_ids = np.append(candidate_ids, batch.ids[candidate_rows[is_match]])

        order = np.lexsort((candidate_ids, -scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_best = order[ranks == k - 1]
        thresholds[query_rows[kth_best]] = scores[kth_best]
        top_k = order[ranks < k]
        query_rows = query_rows[top_k]
        candidate_ids = candidate_ids[top_k]
        scores = scores[top_k]
    return queries.ids[query_rows], candidate_ids, scores
