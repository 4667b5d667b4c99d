"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import functools
import os
import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence

import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grainwise.session import create_literal_df
from tests.support import get_generated_tables_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words\t",
    "ÉCOLE école\r\nStraße İ 日本語 😀 \x00 end",
    "a <|endoftext|>\n\n<|endoftext|> </s> b",
    "x" * 9000,
    " ".join(f"word{i % 977}" for i in range(12000)),
]

# Column names that the operators use internally for intermediate results.
CLASHING_COLUMNS = [
    "id",
    "size",
    "row",
    "count",
    "node",
    "fingerprint",
    "bucket",
    "line",
    "words",
    "score",
    "host",
    "col",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )


def read_generated_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        f"{get_generated_tables_dir(scale)}/{table}.parquet"
    ).to_pylist()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


@functools.cache
def library_encoder(model: str) -> Callable[[str], list[int]]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    if model.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def majority_bits(hashes: Sequence[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
