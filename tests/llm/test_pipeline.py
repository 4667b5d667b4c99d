"""End-to-end pipeline tests on generated documents with injected synthetic defects, and on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grainwise.llm import queries
from grainwise.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_generated_rows,
    with_clashing_columns,
)
from tests.support import get_generated_tables_dir

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings", "conversations"]


def write_tables(output_dir, **rows_by_table):
    for name in TABLES:
        schema = pq.read_schema(f"{get_generated_tables_dir('sf0.01')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_its_target_defect(spark, tmp_path):
    docs, labels, benchmark = (
        read_generated_rows(name, "sf0.01") for name in TABLES[:3]
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    words = [
        word
        for row in docs
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()[::7]
    ]
    clean_words = words[:600]
    contaminated_words = words[600:900]

    def wrap_lines(doc_words, words_per_line):
        return "\n".join(
            " ".join(doc_words[start : start + words_per_line])
            for start in range(0, len(doc_words), words_per_line)
        )

    injected_texts = {
        5000: wrap_lines(clean_words, 40),
        5001: "$$$ ".join(clean_words),
        5002: wrap_lines(clean_words, 40),
        5003: wrap_lines(clean_words, 61),
        5004: wrap_lines(
            [
                *contaminated_words[:100],
                benchmark[0]["text"],
                *contaminated_words[100:],
            ],
            40,
        ),
    }
    docs += [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    docs += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 6000)
    ] + [{"text": "x"}] * 2
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark
    )

    current_df, remaining_ids = (
        with_clashing_columns(queries.read_table(spark, data_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        next_df = materialize(stage(spark, current_df, data_dir))
        assert next_df.dtypes == current_df.dtypes
        current_df = next_df
        remaining_ids.append(
            sorted(
                row.doc_id
                for row in current_df.filter("doc_id BETWEEN 5000 AND 5999").collect()
            )
        )
    assert remaining_ids == [
        [5000, 5002, 5003, 5004],
        [5000, 5003, 5004],
        [5000, 5004],
        [5000],
    ]
    assert current_df.filter("n_chars != length(text)").count() == 0

    packed_df = corpus_pipeline.STAGES[-1][1](spark, current_df, data_dir)
    assert packed_df.filter("piece = 0").count() == current_df.count() > 700


def test_near_duplicate_with_edits_in_several_lines_is_dropped_before_packing(
    spark, tmp_path
):
    docs, labels, benchmark = (
        read_generated_rows(name, "sf0.01") for name in TABLES[:3]
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    words = [
        word
        for row in docs
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()[::7]
    ]
    original = [words[start : start + 30] for start in range(0, 600, 30)]
    # A synthetic near-duplicate, with three words replaced in every other line.
    near_duplicate = [list(line) for line in original]
    for i, line in enumerate(near_duplicate[::2]):
        line[5::10] = words[600 + 3 * i : 603 + 3 * i]
    for doc_id, lines in ((5000, original), (5001, near_duplicate)):
        text = "\n".join(map(" ".join, lines))
        docs.append({"doc_id": doc_id, "text": text, "n_chars": len(text)})
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark
    )

    accepted_df = corpus_pipeline.keep_good_quality(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    assert accepted_df.filter("doc_id >= 5000").count() == 2
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir)
        .filter("doc_id >= 5000")
        .collect()
    } == {5000}


def formatted_conversations(spark, data_dir):
    return queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))
