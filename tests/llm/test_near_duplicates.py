"""Tests that compare SimHash clustering and connected components with brute force on synthetic texts and graphs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from grainwise.llm import hamming
from grainwise.llm.components import connected_components
from grainwise.llm.hamming import to_signed_int64
from grainwise.llm.near_duplicates import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    choose_segment_count,
)
from grainwise.session import materialize, create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_generated_rows,
    least_reachable,
    random_words,
    majority_bits,
    get_executed_plan,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    return majority_bits(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )


def brute_force_clusters(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return least_reachable(fingerprints, edges)


def test_document_groups_match_all_pairs_comparison(spark):
    words = random_words(0, 1500)
    near_duplicates = [
        " ".join([*words[:position], "Changed", *words[position + 1 :]])
        for position in range(0, 1500, 100)
    ]
    texts = dict(
        enumerate(
            [
                *(row["text"] for row in read_generated_rows("documents")),
                *EDGE_CASE_TEXTS,
                *near_duplicates,
            ],
            start=-5,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_clusters(fingerprints, 4).items()
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts.items())), expected
    )
    assert len({row[2] for row in expected}) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("session", "radius", "segments"),
    [(LARGE_DATA_CONF, 4, 3), ({}, 4, 2), ({}, 7, None)],
)
def test_no_edges_missed_at_radius_boundary_or_in_dense_cluster(
    spark, session, radius, segments
):
    rng = random.Random(radius)

    def flip_bits(value, count, num_positions=64):
        return value ^ sum(
            1 << 63 - bit * 63 // (num_positions - 1)
            for bit in rng.sample(range(num_positions), count)
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        0,
        2**64 - 1,
        *centres,
        *(flip_bits(centre, radius + i % 2) for i, centre in enumerate(centres)),
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randrange(12), num_positions=30) for _ in range(500)
    }
    roots = brute_force_clusters(
        {to_signed_int64(value): value for value in fingerprints}, radius
    )
    with settings(spark, session):
        groups_df = group_fingerprints(
            create_literal_df(spark, zip(roots), "fingerprint bigint"), radius, segments
        )
        assert_same_rows(
            groups_df, [(node, root) for node, root in roots.items() if node != root]
        )


def test_probe_join_does_not_broadcast_either_side(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        hamming,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    assert_same_rows(
        group_fingerprints(
            create_literal_df(spark, zip([0, 3, -1]), "fingerprint bigint"), 4
        ),
        [(3, 0)],
    )
    [probe_plan] = [plan for plan in plans if "Generate inline" in plan]
    assert "Broadcast" not in probe_plan


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(300, 500)),
        (7000, 7000),
        (900, 300),
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_literal_df(spark, edges, "one int, other int")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_merge_components_reprocesses_only_linked_roots(spark, monkeypatch):
    input_dfs = []
    monkeypatch.setattr(
        hamming,
        "connected_components",
        lambda df: input_dfs.append(df) or connected_components(df),
    )
    groups_df = create_literal_df(
        spark, [(node, node % 5) for node in range(10, 60)], "node int, root int"
    )
    root_edges = [(3, 1), (4, 3), (70, 2)]
    merged_df = hamming._merge_components(
        groups_df, create_literal_df(spark, root_edges, "group int, other_group int")
    )
    roots = least_reachable(
        [*range(60), 70], [*map(tuple, groups_df.collect()), *root_edges]
    )
    assert_same_rows(
        merged_df.select("node", "root"),
        [(node, root) for node, root in roots.items() if node != root],
    )
    assert [df.count() for df in input_dfs] == [len(root_edges)]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected_rows = [
        (2, "a b"),
        (None, "only here"),
        (None, "nor there"),
        (2, "other"),
        (4, " "),
    ]
    docs_df = create_documents_df(
        spark, [(2, "a b"), (3, "A  B"), (None, "a b"), (5, None), *expected_rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)
    expected_groups = [
        (2, 2),
        (2, 2),
        (3, 2),
        (None, 2),
        (None, None),
        (None, None),
        (2, 2),
        (5, 4),
        (4, 4),
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint"), expected_groups
    )


def test_segment_count_decreases_with_corpus_size():
    assert [choose_segment_count(count, 4) for count in (10**5, 10**10)] == [3, 2]
