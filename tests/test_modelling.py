import random
from collections import defaultdict
from decimal import Decimal
from itertools import permutations, product

import pytest

from grainwise import IntegrityError
from grainwise.modelling import column_sets, dependencies
from grainwise.modelling.decomposition import Entity, decompose
from grainwise.modelling.dependencies import (
    FunctionalDependency,
    discover_dependencies,
    measure_pairwise_dependencies,
)
from grainwise.modelling.sheets import normalize_order_sheet, normalize_statement
from grainwise.modelling.synthesis import (
    find_candidate_keys,
    propose_normal_form,
    synthesize_3nf,
)
from grainwise.session import create_literal_df
from grainwise.sources.store import Store
from tests.support import assert_same_rows

STATEMENT_SCHEMA = "transaction_id long, account_id long, customer_name string, account_type string, amount int, status string"
ORDER_SHEET_SCHEMA = (
    "order_id long, product_id long, customer_name string, order_date string, product_name string, "
    "category_name string, quantity int, unit_price decimal(10,2)"
)


def parse_dependencies(*specs):
    return [FunctionalDependency(tuple(spec[:-2]), spec[-1]) for spec in specs]


@pytest.fixture(scope="module")
def sheet(spark):
    rng = random.Random(0)
    rows = [
        (
            order,
            product,
            f"C{order % 7}",
            f"D{order % 5}",
            f"P{product}",
            [None, "K1", "K2"][product % 3],
        )
        + (rng.randint(1, 3), Decimal(rng.randint(1, 4)))
        for order in range(150)
        for product in rng.sample(range(12), 4)
    ]
    return create_literal_df(spark, rows, ORDER_SHEET_SCHEMA)


@pytest.mark.parametrize("size", [0, 60])
def test_pairwise_dependencies_match_brute_force(spark, size):
    rng = random.Random(size)
    strings = [None, "", "a", "A"]
    rows = [
        (key % 20 or None, key % 4, rng.choice(strings) if key > 50 else None)
        for key in range(size)
    ]
    expected = []
    for lhs, rhs in permutations(range(3), 2):
        values_by_determinant = defaultdict(set)
        for row in rows:
            values_by_determinant[row[lhs]].add(row[rhs])
        violations = sum(len(values) > 1 for values in values_by_determinant.values())
        expected.append(
            (
                "abc"[lhs],
                "abc"[rhs],
                len(values_by_determinant),
                violations,
                violations == 0,
            )
        )
    assert_same_rows(
        measure_pairwise_dependencies(
            create_literal_df(spark, rows, "a long, b int, c string")
        ),
        expected,
    )


def test_single_violating_row_invalidates_dependency(spark):
    df = spark.range(5000).selectExpr(
        "id % 50 AS a", "id % 5 AS b", "IF(id = 4321, -1, id % 2) AS c"
    )
    assert discover_dependencies(df, max_columns=1).trusted == parse_dependencies("a>b")


def test_proposes_keys_and_tables_for_order_sheet(sheet):
    findings = propose_normal_form(sheet).collect()
    assert [row.key_columns for row in findings if row.finding == "key"] == [
        "order_id, product_id",
        "order_id, product_name",
    ]
    assert [row[1:4] for row in findings if row.finding == "table"] == [
        ("order_id", "customer_name, order_date", 150),
        ("product_id", "product_name, category_name", 12),
        ("order_id, product_id", "quantity, unit_price", 600),
    ]


def test_finds_three_column_key_and_reports_incomplete_search(spark):
    rng = random.Random(0)
    rows = [(*key, rng.randrange(3)) for key in product(range(5), repeat=3)]
    flat_df = create_literal_df(spark, rows, "a int, b int, c int, v int")
    assert [row[:3] for row in propose_normal_form(flat_df).collect()] == [
        (finding, "a, b, c", "v") for finding in ("key", "dependency", "table")
    ]
    assert "search_incomplete" in [
        row.finding for row in propose_normal_form(flat_df, max_columns=2).collect()
    ]


def test_preserves_dependency_on_attribute_of_another_table(spark):
    rows = [
        (item, item % 3, region, (item % 3) * region % 4 // 2)
        for item, region in product(range(12), range(5))
    ]
    findings = propose_normal_form(
        create_literal_df(spark, rows, "product int, category int, region int, tax int")
    )
    tables = {
        row.key_columns: row.other_columns
        for row in findings.collect()
        if row.finding == "table"
    }
    assert tables == {
        "product": "category",
        "category, region": "tax",
        "product, region": "",
    }


def test_spurious_dependency_is_reported_but_excluded_from_synthesis(spark):
    prices = [
        (key, max(key, 1), (7 * key + step) % 40)
        for key in range(60)
        for step in range(3)
    ]
    findings = propose_normal_form(
        create_literal_df(spark, prices, "id int, name int, price int")
    ).collect()
    assert [row[:3] for row in findings if row.likely_accident] == [
        ("dependency", "name, price", "id")
    ]
    assert {row.key_columns for row in findings if row.finding == "table"} == {
        "id",
        "id, price",
    }


def test_large_table_is_shuffled_once_per_valid_determinant(spark, monkeypatch):
    df = spark.range(30_000).selectExpr(
        "id div 3 AS product",
        "nullif(greatest(id div 3, 1), 5) AS name",
        "(7 * (id div 3) + id % 3) % 40 AS price",
        "id div 3 % 7 AS category",
    )
    shuffle_keys = []
    original_try_claims = column_sets.try_claims

    def spy_try_claims(table, claims, one_in=1):
        outcomes = original_try_claims(table, claims, one_in)
        shuffle_keys.extend(
            sorted(claim.determinant)
            for claim in outcomes
            if table is df and one_in == 1
        )
        return outcomes

    for module in (column_sets, dependencies):
        monkeypatch.setattr(module, "try_claims", spy_try_claims)
    discovered = discover_dependencies(df)
    product_fds = [
        FunctionalDependency(("product",), name) for name in ("name", "category")
    ]
    spurious_fd_counts = {
        FunctionalDependency(("name", "price"), name): 30_000
        for name in ("product", "category")
    }
    spurious_fd_counts[FunctionalDependency(("name", "category"), "product")] = 10_000
    assert (
        discovered.value_counts
        == dict.fromkeys(product_fds, 10_000) | spurious_fd_counts
    )
    assert discovered.likely_accidents == set(spurious_fd_counts)
    assert shuffle_keys == [["product"], sorted(df.columns)]


def test_violating_row_in_large_table_invalidates_only_affected_dependency(spark):
    df = spark.range(60_000).selectExpr(
        "id div 2 AS a", "id div 2 % 5 AS b", "IF(id = 4321, -1, id div 2 % 3) AS c"
    )
    assert discover_dependencies(df).value_counts == {
        FunctionalDependency(("a",), "b"): 30_000
    }


def test_proposed_decomposition_is_lossless(spark, sheet):
    release = decompose(
        sheet,
        synthesize_3nf(sheet.columns, discover_dependencies(sheet).trusted),
        Store(spark),
    )
    assert sorted(table.rows for table in release.tables.values()) == [12, 150, 600]


def test_synthesis_drops_transitive_dependencies_and_adds_key_table():
    entities = synthesize_3nf("abcd", parse_dependencies("a>b", "a>c", "b>c"))
    assert [
        ("".join(entity.key), "".join(entity.attributes)) for entity in entities
    ] == [("b", "c"), ("a", "b"), ("ad", "")]


def test_finds_all_overlapping_candidate_keys():
    assert sorted(
        map("".join, find_candidate_keys("abc", parse_dependencies("ab>c", "c>a")))
    ) == ["ab", "bc"]


def test_lossy_decomposition_is_not_published(spark):
    flat_df = create_literal_df(
        spark, [(1, 1, "x"), (2, 1, "y")], "line long, account long, holder string"
    )
    entities = [
        Entity("account", ("account",), ("holder",)),
        Entity("line", ("line",), ("account",)),
    ]
    store = Store(spark)
    with pytest.raises(IntegrityError, match="do not join back"):
        decompose(flat_df, entities, store)
    assert store.current().number == 0


def test_normalize_statement_keeps_conflicting_account_versions(spark, warehouse):
    rows = [
        (1, 1, "Ann", "joint", 5, "ok"),
        (1, 1, None, "joint", 5, "ok"),
        (2, 2, "Bo", None, None, None),
    ]
    assert_same_rows(
        normalize_statement(
            create_literal_df(spark, rows, STATEMENT_SCHEMA), warehouse
        ),
        [
            ("account", 1, "Ann", "joint", None, None, None, True),
            ("account", 1, None, "joint", None, None, None, True),
            ("account", 2, "Bo", None, None, None, None, False),
            ("transaction", 1, None, None, 1, 5, "ok", False),
            ("transaction", 2, None, None, 2, None, None, False),
        ],
    )
    assert set(Store(spark, warehouse).current().tables) == {"account", "transaction"}


def test_normalize_order_sheet_assigns_surrogate_keys_in_byte_order(spark, as_if_large):
    price = Decimal(2)
    rows = [
        (1, 7, "b", "d1", "P", None, 1, price),
        (2, 7, None, None, "P", None, None, None),
    ]
    rows += [
        (3, 8, "Z", "d1", None, "K", 3, price),
        (4, 8, "b", "d2", None, "K", 4, price),
    ]
    tables = defaultdict(set)
    for row in normalize_order_sheet(
        create_literal_df(spark, rows, ORDER_SHEET_SCHEMA)
    ).collect():
        tables[row.entity].add((row.id, row.ref_id, row.label))
    assert tables == {
        "customer": {(1, None, "Z"), (2, None, "b"), (3, None, None)},
        "category": {(1, None, "K"), (2, None, None)},
        "product": {(7, 2, "P"), (8, 1, None)},
        "order": {(1, 2, "d1"), (2, 3, None), (3, 1, "d1"), (4, 2, "d2")},
        "line": {(1, 7, None), (2, 7, None), (3, 8, None), (4, 8, None)},
    }
