"""Test the factorisation machine against its definition and the quality classifier on held-out labels."""

import zlib
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grainwise.llm.factorisation import FactorisationMachine, SparseRows
from grainwise.llm.quality import fit_quality_model, quality_score
from grainwise.llm.queries import document_quality, read_table
from grainwise.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_generated_rows
from tests.support import get_generated_tables_dir


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=30), rng.normal(size=(4, 30)))
    rows = SparseRows(
        rng.integers(30, size=20), rng.normal(size=20), np.array([0, 1, 8, 20])
    )
    interactions = model.factors.T @ model.factors
    for start, stop, score in zip(
        rows.bounds, rows.bounds[1:], model.log_odds(rows), strict=False
    ):
        entries = list(
            zip(rows.features[start:stop], rows.values[start:stop], strict=True)
        )
        pairwise_sum = sum(
            interactions[i, j] * x * y for (i, x), (j, y) in combinations(entries, 2)
        )
        assert score == pytest.approx(
            pairwise_sum
            + sum(model.weights[feature] * value for feature, value in entries)
        )


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(0).integers(2, size=(500, 2))
    rows = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(1000, np.float32), np.arange(0, 1001, 2)
    )
    xor_labels = bits[:, 0] ^ bits[:, 1]
    model = FactorisationMachine.fit(rows, xor_labels, width=4, rank=2, penalty=1e-3)
    assert ((model.probabilities(rows) >= 0.5) == xor_labels).all()


@pytest.fixture(scope="module")
def scored(spark):
    return {
        row.doc_id: row
        for row in document_quality(spark, get_generated_tables_dir("sf0.01")).collect()
    }


def test_meets_minimum_recall_on_held_out_labels(scored):
    assert len(scored) == len(read_generated_rows("documents", "sf0.01"))
    for doc_id, row in scored.items():
        assert (row.held_out, row.predicted) == (is_held_out(doc_id), row.score >= 0.5)
    held_out = [
        row
        for row in read_generated_rows("labels", "sf0.01")
        if is_held_out(row["doc_id"])
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        hits = [
            scored[row["doc_id"]].predicted == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(hits) >= min_recall


def test_scores_are_independent_of_held_out_labels_language_source_and_row_order(
    spark, scored, tmp_path
):
    docs = [
        row | {"lang": "xx", "source": None}
        for row in read_generated_rows("documents", "sf0.01")
    ][::-1]
    labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in read_generated_rows("labels", "sf0.01")
    ]
    pq.write_table(
        pa.Table.from_pylist([*docs, docs[0] | {"doc_id": -1}]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    rescored = {
        row.doc_id: row for row in document_quality(spark, str(tmp_path)).collect()
    }
    assert rescored.pop(-1).score == scored[docs[0]["doc_id"]].score
    assert rescored == scored


def test_fit_releases_training_data_memory(spark, monkeypatch):
    docs_df, labels_df = (
        read_table(spark, get_generated_tables_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    pool = pa.default_memory_pool()
    recorded_bytes = []
    spy_pool = SimpleNamespace(
        release_unused=lambda: recorded_bytes.append(pool.bytes_allocated())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: spy_pool)
    bytes_before = pool.bytes_allocated()
    fit_quality_model(docs_df, labels_df)
    [bytes_at_release] = recorded_bytes
    assert bytes_at_release <= bytes_before


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0), (1, 1), (4, None), (None, 1), (9, 0), (99, 1)]]
)
def test_scores_edge_case_rows(spark, labels):
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "same id")]
    )
    metadata_columns = ["host"] if labels else []
    model = fit_quality_model(
        docs_df,
        create_literal_df(spark, labels, "doc_id bigint, quality int"),
        metadata_columns,
    )
    scores = [row[0] for row in docs_df.select(quality_score(docs_df, model)).collect()]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 2
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )
    assert labels or set(scores) == {0.5}
