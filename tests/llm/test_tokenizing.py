"""Test that pre-tokenization gives the same output as the underlying tokenizer library."""

import json
import random

import pyarrow as pa
import pytest

from grainwise.llm import tokenizing
from grainwise.llm.token_counts import count_tokens_per_text, find_single_token_strings
from grainwise.llm.tokenizing import JsonTokenizer, TokenizerFile, open_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, library_encoder

MODELS = ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"]

# Combinations of these fragments exercise every pre-tokenization rule.
FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "▁",
        "\x00",
    ],
    *[
        "the",
        "The",
        "ing",
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "...",
        "!?",
        ");",
        "12",
        "3.5",
        "é",
        "ß",
        "é",
        "日本",
        "😀",
    ],
    *["<|endoftext|>", "<|", "<s>", "</s>", "<unk>", "<0x0A>", "�"],
]


def generate_edge_case_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)
    ]
    return random_texts + [text or "" for text in EDGE_CASE_TEXTS]


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), 7)
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("model", MODELS)
def test_ids_and_counts_match_tokenizer_library(model):
    tokenizer = open_tokenizer(TokenizerFile.read(model))
    texts = generate_edge_case_texts()
    expected = list(map(library_encoder(model), texts))
    assert encode_texts(tokenizer, texts) == [[*ids, 7] for ids in expected]
    counts = count_tokens_per_text(
        tokenizer, find_single_token_strings(tokenizer), pa.array(texts)
    )
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("model", MODELS[:2])
def test_counting_skips_bpe_merges_for_single_token_strings(model, monkeypatch):
    tokenizer = open_tokenizer(TokenizerFile.read(model))
    single_tokens = find_single_token_strings(tokenizer)
    merge_inputs = []
    original_merge = tokenizer.merge_cached
    monkeypatch.setattr(
        tokenizer,
        "merge_cached",
        lambda pre_tokens: merge_inputs.extend(pre_tokens.to_pylist())
        or original_merge(pre_tokens),
    )
    count_tokens_per_text(
        tokenizer, single_tokens, pa.array(["the house of the thanedble people"])
    )
    assert merge_inputs == [" thanedble"]


def test_single_token_strings_exclude_vocabulary_unreachable_by_merges():
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "b": 1, "ab": 2, "ba": 3},
        "merges": [["a", "b"]],
    }
    content = json.dumps(
        {"model": model, "added_tokens": [], "normalizer": None, "pre_tokenizer": None}
    )
    assert sorted(
        find_single_token_strings(JsonTokenizer(content.encode())).to_pylist()
    ) == ["a", "ab", "b"]


@pytest.mark.parametrize("model", MODELS[:2])
def test_encodes_empty_strings_and_empty_batches(model):
    tokenizer = open_tokenizer(TokenizerFile.read(model))
    assert encode_texts(tokenizer, ["", ""]) == [[7], [7]]
    assert encode_texts(tokenizer, []) == []


def test_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    tokenizer = JsonTokenizer(TokenizerFile.read(MODELS[0]).content)
    texts = generate_edge_case_texts()[:1500]
    actual = [
        ids
        for start in range(0, len(texts), 100)
        for ids in encode_texts(tokenizer, texts[start : start + 100])
    ]
    assert actual == [[*library_encoder(MODELS[0])(text), 7] for text in texts]


def test_rejects_unsupported_file_types():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("byte_bpe_50k.tiktoken")
