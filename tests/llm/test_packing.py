"""Tests that sequence packing is valid and about as efficient as sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from grainwise.llm.packing import assemble_sequences, tokenize_and_chunk, pack_best_fit
from grainwise.llm.queries import BYTE_TOKENIZER, packed_documents
from grainwise.session import create_literal_df
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_generated_rows,
    library_encoder,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_generated_tables_dir


def split_into_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*library_encoder(BYTE_TOKENIZER)(text or ""), 2], "<u4")
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, stop) in enumerate(
            zip(boundaries, boundaries[1:], strict=False)
        ):
            yield doc_id, chunk_index, start, stop - start, token_ids[
                start:stop
            ].tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize(
    ("capacity", "choices"),
    [
        (1024, range(1, 1025)),
        (1024, range(180, 520)),
        (256, [1] * 40 + [*range(2, 70)]),
        (100, [33]),
        (1, [1]),
    ],
    ids=["any", "middling", "tiny", "equal", "full"],
)
def test_packing_is_valid_and_near_sequential_best_fit(spark, capacity, choices):
    lengths = random.Random(0).choices(choices, k=3000)
    packed_rows = pack_best_fit(
        create_literal_df(spark, enumerate(lengths), "name int, length int"), capacity
    ).collect()
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    assert len(validate_sequences(packed_rows, capacity)) <= 1.01 * sequential_best_fit(
        lengths, capacity
    )


def test_documents_are_chunked_correctly_and_packed_efficiently(spark, as_if_large):
    packed_rows = packed_documents(spark, get_generated_tables_dir("sf0.001")).collect()
    chunks = list(
        split_into_chunks(
            [(row["doc_id"], row["text"]) for row in read_generated_rows("documents")],
            1024,
        )
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert len(validate_sequences(packed_rows, 1024)) <= sequential_best_fit(
        [chunk[3] for chunk in chunks], 1024
    )


def test_assembled_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a a a"),
        (None, "a a a"),
        (50, "a a a a a a a"),
    ]
    packed_df = pack_best_fit(
        tokenize_and_chunk(create_documents_df(spark, rows), BYTE_TOKENIZER, 2, 4), 4
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], split_into_chunks(rows, 4))
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in chunks),
            [row.offset for row in chunks],
        )
        for sequence_id, chunks in validate_sequences(packed_rows, 4).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_invalid_lengths_get_null_offset_and_other_columns_are_preserved(spark):
    chunks_df = with_clashing_columns(
        create_literal_df(
            spark, [(None, 7), (0, 7), (11, 7), (10, 7)], "length int, offset int"
        )
    )
    packed_df = pack_best_fit(chunks_df, 10)
    assert packed_df.columns == ["length", *CLASHING_COLUMNS, "sequence_id", "offset"]
    assert {row.length: row.offset for row in packed_df.collect()} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
