import pytest

from grainwise.llm.queries import token_counts
from grainwise.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_generated_rows,
    library_encoder,
    get_executed_plan,
)
from tests.support import assert_same_rows, get_generated_tables_dir


@pytest.mark.parametrize("model", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_edge_case_counts_match_tokenizer_library(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    expected = [
        (doc_id, len((text or "").encode()), len(library_encoder(model)(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(create_documents_df(spark, rows), model), expected)


def test_counts_tokens_without_shuffle(spark):
    counts_df = token_counts(spark, get_generated_tables_dir("sf0.001"))
    assert "Exchange" not in get_executed_plan(counts_df)
    encode = library_encoder("piece_bpe_32k.model")
    expected_counts = [
        (row["doc_id"], row["text"], len(encode(row["text"])))
        for row in read_generated_rows("documents")
    ]
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), count, count > 4096)
            for doc_id, text, count in expected_counts
        ],
    )
