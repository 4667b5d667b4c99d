"""Tests for publishing, archiving and appending to stored tables."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grainwise import (
    IntegrityError,
    PublishError,
    clinic,
    files,
    load_dataset,
    open_dataset,
    retail,
)
from grainwise.datasets.ledger import LEDGER, MERCHANTS, TRANSACTIONS
from grainwise.datasets.retail import CATEGORIES, ORDER_ITEMS, RETAIL
from grainwise.plans.append import append_validated, append_with_generated_keys
from grainwise.plans.archive import publish_tables
from grainwise.plans.lookups import lookup_by_foreign_key
from grainwise.session import create_literal_df
from grainwise.sources.store import Store
from grainwise.sources.tables import open_extracts
from tests.awkward import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_generated_tables_dir,
    write_extracts,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_concurrent_publish_from_same_release_fails(spark, warehouse):
    stale_release = Store(spark, warehouse).current()
    other_release = Store(spark, warehouse).current()
    other_release.replace_with({}, author="theirs")
    with pytest.raises(PublishError, match="another writer"):
        stale_release.replace_with({}, author="mine")
    assert Store(spark, warehouse).current().notes == {"author": "theirs"}


def test_written_rows_are_invisible_until_published(spark, warehouse):
    store = Store(spark, warehouse)
    assert store.write("numbers", spark.range(3, 8), "id").rows == 5
    with pytest.raises(PublishError, match="numbers"):
        store.current().read("numbers")


def test_only_folders_of_superseded_releases_are_unused(spark, awkward, warehouse):
    first_load_df = clinic.load_typed_patients(spark, awkward, warehouse)
    clinic.load_typed_patients(spark, awkward, warehouse)
    [unused_folder] = Store(spark, warehouse).unused_folders()
    assert all(Path(unused_folder).name in file for file in first_load_df.inputFiles())
    assert Store(spark, warehouse).unused_folders(keep=2) == []


def test_current_release_lookup_needs_few_existence_checks(
    spark, warehouse, monkeypatch
):
    store = Store(spark, warehouse)
    for release_number in range(1, 101):
        assert store.current().update_with({}).number == release_number
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert store.current().number == 100 and len(calls) == 3
    assert Store(spark, warehouse).current().number == 100 and len(calls) < 35


def test_data_dictionary_describes_latest_archive(spark, sample, awkward, warehouse):
    retail.archive_retail(spark, sample, warehouse)
    entries = {
        row[:2]: row
        for row in retail.archive_retail(spark, awkward, warehouse).collect()
    }
    assert len(entries) == 23
    for table in RETAIL.tables:
        rows = EDGE_CASE_ROWS[RETAIL.full_name(table)]
        for index, field in enumerate(table.fields):
            non_null_count = sum(row[index] is not None for row in rows)
            expected = (
                index + 1,
                field.type,
                field.required,
                len(rows),
                non_null_count,
                table.grain,
                field.comment or None,
            )
            assert entries[RETAIL.full_name(table), field.name][2:] == expected


def test_lookup_layout_clusters_files_by_foreign_key(spark, warehouse, as_if_large):
    retail.archive_retail(
        spark, get_generated_tables_dir("sf0.001"), warehouse, for_lookups=True
    )
    paths = sorted(get_file_mtimes(f"{warehouse}/data/order_items"))
    order_ids = [
        key
        for path in paths
        for key in pq.read_table(path)["order_id"].drop_null().to_pylist()
    ]
    assert len(paths) > 1 and order_ids == sorted(order_ids)


def test_typed_and_quarantined_counts_add_up_to_input(spark, awkward, warehouse):
    typed_df = clinic.load_typed_patients(spark, awkward, warehouse)
    quarantine_df = Store(spark, warehouse).current().read("patients_quarantine")
    assert (typed_df.count(), quarantine_df.count()) == (14, 10)
    with pytest.raises(IntegrityError, match="10 records do not fit patients"):
        clinic.load_typed_patients(spark, awkward, warehouse, strict=True)
    assert Store(spark, warehouse).current().number == 1


def test_order_lines_without_natural_key_are_quarantined(spark, awkward, warehouse):
    retail.merge_order_lines(spark, awkward, warehouse)
    quarantine_df = (
        Store(spark, warehouse)
        .current()
        .read("order_items_quarantine")
        .select("order_item_id", "reject_column")
    )
    assert dict(quarantine_df.collect()) == {
        46: "order_id",
        47: "product_id",
        48: "order_id",
    }


def test_validated_append_inserts_valid_rows_once(spark, sample, warehouse, tmp_path):
    store = load_dataset(spark, sample, LEDGER, warehouse).store
    mtimes_before = get_file_mtimes(warehouse)
    input_rows = [
        (10, 1, None, "1"),
        (11, 1, None, "1"),
        (11, 1, None, "1"),
        (12, 9, 1, "1"),
        (13, 1, 1, None),
    ]
    root = write_extracts(
        tmp_path / "in",
        ledger_transactions=[(*row, "credit", "", "completed") for row in input_rows],
    )
    batch_df = open_extracts(spark, root, LEDGER).delivered("transactions")

    def append_batch():
        return dict(
            append_validated(store, TRANSACTIONS, batch_df)
            .select("transaction_id", "outcome")
            .collect()
        )

    assert append_batch() == {
        10: "duplicate_key",
        11: "inserted",
        12: "orphan",
        13: "missing_value",
    }
    assert append_batch()[11] == "duplicate_key"
    assert mtimes_before.items() <= get_file_mtimes(warehouse).items()
    assert store.current().read("transactions_quarantine").count() == 4
    assert (
        open_dataset(spark, warehouse, LEDGER).view("transactions_typed").count() == 11
    )


def test_appended_rows_can_reference_stored_or_same_batch_parents(spark, warehouse):
    store = Store(spark, warehouse)
    publish_tables(
        store,
        {
            CATEGORIES: create_literal_df(
                spark, [(1, "Stored", None)], CATEGORIES.schema
            )
        },
    )
    rows = [
        (1, "Again", None),
        (2, "Child", 1),
        (3, "Grandchild", 2),
        (4, None, 1),
        (5, "Below a bad one", 4),
    ]
    outcomes_df = append_validated(
        store, CATEGORIES, create_literal_df(spark, rows, CATEGORIES.schema)
    )
    assert dict(outcomes_df.select("category_id", "outcome").collect()) == {
        1: "duplicate_key",
        2: "inserted",
        3: "inserted",
        4: "missing_value",
        5: "parent_rejected",
    }


@pytest.mark.parametrize(
    ("stored", "first"), [([], 1), ([(5, "old", "x"), (2**40, "old", "x")], 2**40 + 1)]
)
def test_generated_keys_continue_from_last_assigned_key(
    spark, warehouse, stored, first
):
    store = Store(spark, warehouse)
    publish_tables(
        store, {MERCHANTS: create_literal_df(spark, stored, MERCHANTS.schema)}
    )
    for names in ([None, "b", "a"], [], ["c"]):
        batch_df = create_literal_df(
            spark,
            [("x", name) for name in names],
            "category string, merchant_name string",
        )
        release = append_with_generated_keys(
            store, MERCHANTS, batch_df, ["merchant_name"]
        )
    appended_rows = [
        (key, name, "x") for key, name in enumerate(["a", "b", None, "c"], start=first)
    ]
    assert to_multiset(release.read("merchants")) == to_multiset(stored + appended_rows)


def test_validated_append_checks_rows_and_generates_missing_keys(
    spark, sample, warehouse
):
    initial_release = load_dataset(spark, sample, LEDGER, warehouse, for_lookups=True)

    def insert(*rows):
        full_rows = [
            (key, account_id, 4, Decimal(amount), "credit", "", "completed")
            for key, account_id, amount in rows
        ]
        outcomes_df = append_validated(
            initial_release.store,
            TRANSACTIONS,
            create_literal_df(spark, full_rows, TRANSACTIONS.schema),
        )
        return {
            int(row.amount): (row.transaction_id, row.outcome)
            for row in outcomes_df.collect()
        }

    null_key_rows = [
        (None, 1, 1),
        (None, 1, 1),
        (None, 999, 2),
        (None, None, 3),
        (None, 2, 6),
    ]
    assert insert(*null_key_rows, (20, 1, 4), (10, 1, 5)) == {
        1: (21, "inserted"),
        2: (None, "orphan"),
        3: (None, "missing_value"),
        4: (20, "inserted"),
        5: (10, "duplicate_key"),
        6: (22, "inserted"),
    }
    assert insert((None, 3, 7), (22, 1, 8)) == {
        7: (23, "inserted"),
        8: (22, "duplicate_key"),
    }
    merchant_transactions_df = lookup_by_foreign_key(
        initial_release.store.current(), TRANSACTIONS, "merchant_id", [4]
    )
    assert sorted(row.transaction_id for row in merchant_transactions_df.collect()) == [
        3,
        20,
        21,
        22,
        23,
    ]
    assert initial_release.store.release(1).read("transactions").count() == 10
    with pytest.raises(PublishError, match="checked load"):
        append_with_generated_keys(
            initial_release.store, TRANSACTIONS, merchant_transactions_df, ["amount"]
        )


def test_load_for_lookups_clusters_rows_by_foreign_key(spark, warehouse, as_if_large):
    release = load_dataset(
        spark, get_generated_tables_dir("sf0.001"), RETAIL, warehouse, for_lookups=True
    )
    order_item = release.read("order_items").first()
    for column in ("order_id", "product_id"):
        matched_df = lookup_by_foreign_key(
            release, ORDER_ITEMS, column, [order_item[column]]
        )
        assert_same_rows(
            matched_df,
            release.read("order_items").filter(f"{column} = {order_item[column]}"),
        )
        grouped_by_file = spark.read.parquet(
            *map(unquote, matched_df.inputFiles())
        ).groupBy("_metadata.file_name")
        key_ranges = sorted(
            row[1:]
            for row in grouped_by_file.agg(F.min(column), F.max(column)).collect()
        )
        assert len(key_ranges) > 1 and all(
            prev[1] <= curr[0]
            for prev, curr in zip(key_ranges, key_ranges[1:], strict=False)
        )
    children_df = retail.look_up_children(
        spark, warehouse, {"order_id": [order_item.order_id]}
    )
    assert (
        "retail_order_items",
        "order_id",
        order_item.order_item_id,
        order_item.order_id,
    ) in children_df.collect()
    assert release.store.current().number == 1


def test_order_extract_includes_referenced_rows_and_is_idempotent(
    spark, awkward, tmp_path
):
    extracted_rows = retail.extract_orders(
        spark, awkward, "2025-12-2", str(tmp_path)
    ).collect()
    for name, keys in (
        ("orders", {20, 21, 22}),
        ("categories", {*range(1, 12), *range(20, 26), *range(30, 34)}),
    ):
        assert {
            row.row_key for row in extracted_rows if row.table_name == f"retail_{name}"
        } == keys
    assert {row[:2] for row in extracted_rows if row.orphan} == {
        ("retail_orders", 22),
        ("retail_categories", 20),
    }
    assert_same_rows(
        retail.extract_orders(spark, str(tmp_path), "2025-12-2"), extracted_rows
    )
