"""Tests that compare approximate nearest neighbour search with brute force on generated and synthetic vectors."""

import math

import numpy as np
import pytest

from grainwise.llm.neighbours import SearchConfig, find_nearest_neighbours
from grainwise.llm.queries import embedding_neighbours
from grainwise.llm.vector_index import (
    VectorIndex,
    VectorBatch,
    scan_top_k,
    prune_candidates,
)
from grainwise.session import create_literal_df
from tests.llm.support import read_generated_rows, with_clashing_columns
from tests.support import assert_same_rows, get_generated_tables_dir


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall(results, vectors_by_id, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), np.float64)
    hits = 0
    assert {row.query_id for row in results} == set(query_ids)
    for query_id in query_ids:
        scores = dict(
            zip(
                ids.tolist(),
                (matrix * vectors_by_id[query_id]).sum(axis=1),
                strict=True,
            )
        )
        ground_truth = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += len(set(ground_truth) & {row.vec_id for row in neighbours})
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_generated_embeddings(spark, scale):
    vectors_by_id = {
        row["vec_id"]: row["embedding"]
        for row in read_generated_rows("embeddings", scale)
    }
    results = embedding_neighbours(spark, get_generated_tables_dir(scale)).collect()
    assert (
        recall(
            results,
            vectors_by_id,
            [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark, as_if_large):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 40))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 40)
    )
    matrix *= rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0] * 4
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors_by_id.items())
    results = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        10,
        SearchConfig(sample_rows=900, cell_rows=40),
    ).collect()
    assert recall(results, vectors_by_id, range(0, 1500, 10), 10) >= 0.9


def test_pruning_drops_most_candidates_and_keeps_nearly_all_true_neighbours():
    matrix = np.random.default_rng(0).normal(size=(4000, 128))
    index = VectorIndex.fit(matrix, len(matrix), 10, 0.9)
    candidates = VectorBatch.of(np.arange(4000), matrix, index, 16)
    scores = matrix[:50] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    for num_blocks, max_retained_fraction in ((6, 0.25), (8, 0.003)):
        truncated = candidates._replace(blocks=candidates.blocks[:num_blocks])
        retained = prune_candidates(
            truncated.part(slice(50)), truncated, thresholds, sigmas=3
        )
        assert len(retained[0]) <= max_retained_fraction * scores.size
        assert (scores[retained] >= thresholds[retained[0]]).sum() >= 0.99 * 500


def test_skipping_duplicates_that_lose_tie_breaks_preserves_top_k():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 24))
    ids = rng.permutation(600) + 1
    matrix[:400], ids[:30] = matrix[0], 0
    batch = VectorBatch.of(
        ids, matrix, VectorIndex.fit(matrix, len(matrix), 10, 0.9), 8
    )
    candidates = batch.contenders(10)
    thresholds = np.full(600, -math.inf)
    assert len(candidates.ids) == 30 + 10 + 200
    np.testing.assert_equal(
        scan_top_k(batch, candidates, thresholds, 10, sigmas=9),
        scan_top_k(batch, batch, thresholds, 10, sigmas=9),
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (13, [2.0, 0.0]),
        (12, [0.0, 1.0]),
        (12, [0.0, 1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id <= 10"), vectors_df, 20
    )
    assert_same_rows(
        neighbours_df,
        [(10, 1, 12, 2.0), (10, 2, 12, 2.0), (10, 3, 13, 2.0), (10, 4, 11, -3.0)],
    )
    assert (
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 10"), 20
        ).count()
        == 3
    )
    assert (
        find_nearest_neighbours(
            vectors_df.filter("vec_id < 10"), vectors_df, 20
        ).count()
        == 0
    )
