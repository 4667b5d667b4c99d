"""Compare distributed operators with brute-force results on skewed data (one key has a third of the rows)."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from grainwise.operators import ordering
from grainwise.operators.hierarchy import resolve_ancestry, propagate_distance
from grainwise.operators.joins import equi_join, lookup, join_parent
from grainwise.operators.key_ranges import MAX_RANGES, compute_key_ranges
from grainwise.operators.numbering import with_row_number, with_running_totals
from grainwise.operators.ordering import Descending, page, build_sort_order
from grainwise.operators.pairs import count_cooccurrences
from grainwise.operators.skew import HOT_KEY_ROWS_CONF, hot_keys
from grainwise.session import materialize, create_literal_df
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with two hot keys: 7 (a third of the rows) and null (a fifth)."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 < 3 THEN NULL ELSE id % 500 END AS key"
    with settings(
        spark,
        LARGE_DATA_CONF
        | {HOT_KEY_ROWS_CONF: "50", "spark.sql.shuffle.partitions": "16"},
    ):
        yield spark.range(ROW_COUNT, numPartitions=24).selectExpr("id", key_expr)


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_keys_detects_only_skewed_keys(skewed):
    assert len(hot_keys(skewed, ["key"])) == 2


def test_small_input_is_not_sampled(spark):
    assert (
        hot_keys(
            spark.range(10).select(raise_error(lit("was read")).alias("key")), ["key"]
        )
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_equi_join(spark, skewed, how, nulls_match):
    parent_rows = [
        (7, "one"),
        (7, "two"),
        (None, "none"),
        *((key, "other") for key in range(8, 300)),
    ]
    parent_df = create_literal_df(spark, parent_rows, "key int, name string")
    joined_df = lookup(skewed, parent_df, "key", how, nulls_match=nulls_match)
    assert_same_rows(joined_df, equi_join(skewed, parent_df, ["key"], how, nulls_match))


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "exact copies"]
)
def test_lookup_spreads_hot_key_across_partitions(spark, skewed, columns):
    child_df = skewed.select(*columns)
    parent_df = spark.range(500).selectExpr("id AS key", "id AS name")
    assert largest_partition_share(child_df.join(parent_df, "key", "left")) > 0.33
    assert largest_partition_share(lookup(child_df, parent_df, "key", "left")) < 0.15


def test_row_numbers_are_consecutive_and_ties_span_partitions(skewed, tmp_path):
    keys_df = skewed.select("key")
    numbered_df = with_row_number(
        keys_df,
        build_sort_order(keys_df, [Descending(1)]),
        start=10,
        folder=str(tmp_path / "listing"),
    )
    expected = sorted(
        (row.key for row in keys_df.collect()),
        key=lambda key: (key is not None, -(key or 0)),
    )
    assert_same_rows(
        numbered_df,
        [(key, row_number) for row_number, key in enumerate(expected, start=10)],
    )

    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted((tmp_path / "listing").glob("*.parquet"))
    ]
    assert [key for file_keys in keys_per_file for key in file_keys] == expected
    assert max(map(len, keys_per_file)) < 0.15 * ROW_COUNT


def test_with_row_number_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        with_row_number(spark.range(3), [col("id")], folder=str(tmp_path))


def test_running_totals_carry_across_partitions_of_hot_key(skewed):
    df = skewed.withColumn("amount", when(col("id") > 1500, col("id") % 11 - 5))
    totals_df = with_running_totals(df, {"total": col("amount")}, ["key"], ["id"])
    groups = defaultdict(list)
    for row in sorted(df.collect()):
        groups[row.key].append(row)
    expected = []
    for group in groups.values():
        running_totals = accumulate(
            (row.amount for row in group), lambda acc, x: x if acc is None else acc + x
        )
        expected += [
            (*row, total) for row, total in zip(group, running_totals, strict=True)
        ]
    assert_same_rows(totals_df, expected)
    assert largest_partition_share(totals_df) < 0.2


@pytest.mark.parametrize("shallow_rows", [0, 1000], ids=["deep", "shallow"])
def test_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, shallow_rows):
    monkeypatch.setattr(ordering, "SHALLOW_PAGE_ROWS", shallow_rows)
    df = spark.range(25).selectExpr("id % 4 AS score", "id")
    paged_rows = [
        row
        for offset in (0, 10, 20, 30)
        for row in page(df, [Descending("score"), "id"], 10, offset).collect()
    ]
    ranking = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert sorted(paged_rows) == [
        (row_number, *row) for row_number, row in enumerate(ranking, start=1)
    ]


def test_sort_order_follows_null_ordering_option(spark):
    df = create_literal_df(spark, [("b",), (None,), ("B",)], "name string")

    def get_sorted_names(key, nulls):
        return [
            row.name
            for row in df.orderBy(*build_sort_order(df, [key], nulls)).collect()
        ]

    assert get_sorted_names("name", "high") == ["B", "b", None]
    assert get_sorted_names(Descending(1), "high") == [None, "b", "B"]
    assert get_sorted_names(1, "low") == [None, "B", "b"]
    assert get_sorted_names(Descending("name"), "low") == ["b", "B", None]
    with pytest.raises(ValueError):
        build_sort_order(df, [0])


def test_join_parent_can_drop_root_nodes(spark):
    nodes_df = create_literal_df(
        spark, [(1, None, "root"), (2, 1, "leaf")], "id bigint, up bigint, name string"
    )
    assert join_parent(
        nodes_df, "id", "up", {"name": "above"}, keep_roots=False
    ).collect() == [(2, 1, "leaf", "root")]


def test_outlier_key_gets_separate_range_and_filter_is_pushed_down(spark, capsys):
    range_start = 7 * 10**9
    ranges = compute_key_ranges(
        spark.range(range_start, range_start + 3_000_000).union(spark.range(5, 6)), "id"
    )
    assert ranges.spans == ((5, 5), (range_start, range_start + 2_999_999))
    assert ranges.overlap(0, 5) and not ranges.overlap(6, range_start - 1)
    materialize(spark.range(1)).filter(ranges.contain("id")).explain("formatted")
    assert f"GreaterThanOrEqual(id,{range_start})" in capsys.readouterr().out


@pytest.mark.parametrize(("count", "spread"), [(0, 1), (40, 2**29), (3000, 2**63)])
def test_key_ranges_respect_max_ranges_and_cover_every_key(spark, count, spread):
    rng = random.Random(count)
    keys = [
        None,
        *(rng.randrange(-spread, spread) for _ in range(count)),
        *[-spread, spread - 1][:count],
    ]
    df = create_literal_df(spark, [(key,) for key in keys], "id bigint")
    ranges = compute_key_ranges(df, "id")
    assert len(ranges.spans) <= MAX_RANGES
    assert_same_rows(df.filter(ranges.contain("id", nulls_match=True)), df)


def random_forest(seed):
    """Random parents with roots, missing parents and loops, beside one chain that is 70 deep."""
    rng = random.Random(seed)
    parents = {node: rng.choice([None, 999, *range(60)]) for node in range(60)}
    return (
        parents
        | {node: node - 1 for node in range(101, 170)}
        | {100: rng.choice([None, 169])}
    )


def trace_ancestors(parents, node):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return "rooted" if node is None else "loop" if node in chain else "broken", chain


@pytest.mark.parametrize("seed", range(3))
def test_resolve_ancestry_matches_brute_force_traversal(spark, seed):
    parents = random_forest(seed)
    ancestry_df = resolve_ancestry(
        create_literal_df(spark, parents.items(), "id bigint, up bigint"), "id", "up"
    )
    assert_same_rows(
        ancestry_df, [(node, *trace_ancestors(parents, node)) for node in parents]
    )


@pytest.mark.parametrize("seed", range(3))
def test_propagates_shortest_distance_to_every_descendant(spark, seed):
    parents = random_forest(seed)
    initial_distances = {3: 0, 17: 5, 40: 0, 101: 0, 103: 9}
    nodes_df = create_literal_df(
        spark,
        [(*edge, initial_distances.get(edge[0])) for edge in parents.items()],
        "id long, up long, d int",
    )

    def get_min_distance(node):
        chain = trace_ancestors(parents, node)[1]
        return min(
            (
                hops + initial_distances[ancestor]
                for hops, ancestor in enumerate(chain)
                if ancestor in initial_distances
            ),
            default=None,
        )

    assert_same_rows(
        propagate_distance(nodes_df, "id", "up", "d"),
        [(node, get_min_distance(node)) for node in parents],
    )


@pytest.mark.parametrize(("block", "at_least"), [(100, 2), (4, 2), (1, 3)])
def test_cooccurrence_counts_are_exact_for_any_block_size(spark, block, at_least):
    rng = random.Random(block)
    sizes = [40, 25, 25, 12, 5, *(rng.randint(1, 4) for _ in range(40))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    entries = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    df = create_literal_df(
        spark,
        [*entries, *entries[:20], (None, 1), (None, 2), (0, None)],
        "basket long, item long",
    )

    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for _, item in entries)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= at_least
    ]
    assert_same_rows(
        count_cooccurrences(df, "basket", "item", at_least, block), expected
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Enumerating all pairs of 300,000 items would produce 45 billion rows."""
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    df = large_basket_df.union(
        create_literal_df(spark, [(1, 5), (1, 6)], "basket long, item long")
    )
    assert count_cooccurrences(df, "basket", "item").collect() == [(5, 6, 2, 2, 2)]
