"""Tests that inject benchmark passages into synthetic documents and compare the index with brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grainwise.llm import decontamination
from grainwise.llm.decontamination import (
    HammingIndex,
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from grainwise.llm.queries import contaminated_documents
from grainwise.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_generated_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_generated_tables_dir


def weights(words):
    counts = Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))
    return Counter(
        {
            shingle: count * len("".join(shingle).encode())
            for shingle, count in counts.items()
        }
    )


def weighted_jaccard(left, right):
    return (weights(left) & weights(right)).total() / (
        weights(left) | weights(right)
    ).total()


def text(*parts):
    return " ".join(word for part in parts for word in part)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch, strict=True)
    }
    assert matches == set(
        zip(
            *np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
            strict=True,
        )
    )


def test_finds_verbatim_item_of_any_length_at_any_offset(monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 97)
    items = [random_words(length, length) for length in (*range(5, 70), 255, 256, 900)]
    texts = [
        text(random_words(1, len(item) % 7), item, random_words(2, len(item) % 3))
        for item in items
    ]
    matches = BenchmarkIndex(list(map(text, items)), MatchConfig()).matches(
        pa.array(texts)
    )
    assert matches == {(i, i): 1 for i in range(len(items))}
    assert all(
        0.8 * length < decontamination.window_size(length) <= length
        for length in range(1, 256)
    )


@pytest.mark.parametrize(
    ("length", "first", "changed"),
    [(24, 22, 2), (32, 29, 3), (48, 44, 4), (128, 60, 9)],
)
def test_finds_all_edited_copies_meeting_similarity_threshold(length, first, changed):
    # Synthetic items, each quoted with a contiguous span of words replaced.
    items = [random_words(seed, length) for seed in range(100)]
    copies = [
        [*item[:first], *random_words(text(item), changed), *item[first + changed :]]
        for item in items
    ]
    texts = [
        text(random_words(200, 30), copy, random_words(201, 30)) for copy in copies
    ]
    matches = BenchmarkIndex(list(map(text, items)), MatchConfig()).matches(
        pa.array(texts)
    )
    similar_pairs = {
        (i, i)
        for i, item in enumerate(items)
        if weighted_jaccard(item, copies[i]) >= 0.8
    }
    assert len(similar_pairs) > 50 and similar_pairs <= set(matches)


@pytest.mark.parametrize(("min_similarity", "at_once"), [(0.8, 1 << 18), (0.5, 40)])
def test_matches_equal_brute_force_sliding_window(monkeypatch, min_similarity, at_once):
    monkeypatch.setattr(decontamination, "_COMPARED_AT_ONCE", at_once)
    # Synthetic items, some highly repetitive, quoted with words inserted, deleted or replaced.
    rng, items, texts = random.Random(0), [], [[]]
    for item_index in range(12):
        vocabulary = random_words(item_index % 4, [2, 3, 50, 500][item_index % 4])
        items.append(rng.choices(vocabulary, k=rng.randint(5, 48)))
        for _ in range(3):
            copy = list(items[-1])
            position = rng.choice(
                [0, rng.randrange(len(items[-1])), len(items[-1]) - 2]
            )
            copy[position : position + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
            prefix, suffix = (
                rng.choices(vocabulary, k=rng.choice([0, 1, 9])) for _ in range(2)
            )
            texts.append(prefix + copy + suffix)
    expected = {}
    for text_index, words in enumerate(texts):
        for item_index, item in enumerate(items):
            passages = (
                words[max(start, 0) : start + len(item)]
                for start in range(1 - len(item), len(words))
            )
            best_similarity = (
                max(weighted_jaccard(item, passage) for passage in passages)
                if set(item) & set(words)
                else 0
            )
            if best_similarity >= min_similarity:
                expected[text_index, item_index] = best_similarity
    index = BenchmarkIndex(
        list(map(text, items)), MatchConfig(min_similarity=min_similarity)
    )
    assert (
        len(expected) > 10
        and index.matches(pa.array(list(map(text, texts)))) == expected
    )
    assert (
        index.matches(pa.array([""]))
        == BenchmarkIndex(["too short"], MatchConfig()).matches(
            pa.array([text(*items)])
        )
        == {}
    )


def test_only_long_lines_of_an_item_match_individually():
    question = random_words(1, 8)
    hint = random_words(2, 20)
    answer = random_words(3, 7)
    index = BenchmarkIndex(
        ["unrelated", "\n".join(map(text, (question, hint, answer)))], MatchConfig()
    )
    assert index.matches(
        pa.array([text(answer, random_words(4, 30)), text(question, answer)])
    ) == {(1, 1): 1}


def test_contamination_is_determined_by_exact_similarity(spark, as_if_large):
    item = random_words(1, 58)
    other_item = random_words(2, 20)
    filler = random_words(3, 300)
    edited = [*item[:30], "changed", *item[31:]]
    truncated = item[:-2]
    rows = [
        (100, text(filler, item, filler, other_item)),
        (101, text(filler, ["“" + " —\n".join(item).upper() + "”"])),
        (102, text(filler, edited, filler)),
        (103, text(truncated)),
        (104, text(filler, item[::-1])),
        (105, text(filler, item[:29])),
        (106, text(item[29:], filler, ["yes"])),
        *[(None, text(other_item))] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    items = [
        (7, text(item)),
        (9, text(item)),
        (8, text(other_item)),
        (1, None),
        (2, ""),
        (3, "Yes"),
    ]
    items += [(None, text(random_words(4, 9)))]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = with_clashing_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )
    expected = [
        (100, True, 2, 7, 1.0),
        (101, True, 1, 7, 1.0),
        *[(None, True, 1, 8, 1.0)] * 2,
    ]
    expected += [
        (102, True, 1, 7, weighted_jaccard(item, edited)),
        (103, True, 1, 7, weighted_jaccard(item, truncated)),
    ]
    clean_ids = [104, 105, 106, *range(len(EDGE_CASE_TEXTS))]
    expected += [(doc_id, False, 0, None, None) for doc_id in clean_ids]
    for config in (MatchConfig(), MatchConfig(block_chars=300)):
        assert_same_rows(find_contamination(docs_df, benchmark_df, config), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.filter(docs_df.doc_id.isin(clean_ids)),
    )


def test_flags_exactly_the_documents_that_quote_a_benchmark_item(spark):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = list(map(normalize_text, read_generated_rows("benchmark", "sf0.01")))
    expected_ids = {
        row["doc_id"]
        for row in read_generated_rows("documents", "sf0.01")
        if any(map(normalize_text(row).__contains__, items))
    }
    flagged = (
        contaminated_documents(spark, get_generated_tables_dir("sf0.01"))
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
