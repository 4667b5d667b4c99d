import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from grainwise import (
    DeclarationError,
    ExtractError,
    IntegrityError,
    ledger,
    load_dataset,
    load_datasets,
    open_dataset,
    quality,
    retail,
    use_dataset,
)
from grainwise.datasets import CLINIC, LEDGER
from grainwise.datasets.ledger import TRANSACTIONS
from grainwise.plans.append import append_validated
from grainwise.plans.load import LoadRejectedError, get_dataset_store
from grainwise.session import create_literal_df
from grainwise.sources.tables import open_release
from tests.sample import SAMPLE_ROWS
from tests.support import assert_same_rows, to_multiset, write_extracts

LIBRARY_DECLARATION = """
name = "library"

[[tables]]
name = "books"
grain = "One book."
fields = [{ name = "book_id", type = "int" }, { name = "title", type = "string" }]

[[tables]]
name = "loans"
grain = "One loan of a book."
fields = [
    { name = "loan_id", type = "bigint" },
    { name = "book_id", type = "bigint", parent = "books" },
    { name = "fee", type = "decimal(6,2)", required = false },
]

[[views]]
name = "fees"
comment = "Fees per book."
sql = "SELECT book_id, sum(fee) AS fees FROM {loans} GROUP BY book_id"

[[controls]]
name = "fees"
measure = "sum"
table = "loans"
argument = "fee"
"""


class SimulatedCrash(Exception):
    pass


def crash_before_transactions(name):
    if name == "transactions":
        raise SimulatedCrash


def list_data_folders(warehouse, table):
    return sorted(Path(warehouse, "ledger", "data", table).iterdir())


def write_library(folder, declaration=LIBRARY_DECLARATION):
    (folder / "library.dataset.toml").write_text(declaration)
    (folder / "library_books.csv").write_text("title,book_id\nFirst,1\nSecond,two\n")
    loans_sql = (
        "INSERT INTO loans (loan_id, book_id, fee) VALUES (1, 1, 2.5), (2, 2, 9);"
    )
    (folder / "library_loans.sql").write_text(loans_sql)
    return str(folder)


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("loaded"))
    return warehouse, load_datasets(spark, awkward, warehouse)


@pytest.mark.parametrize(
    "check",
    [
        quality.check_primary_keys,
        quality.check_required_columns,
        quality.check_foreign_keys,
    ],
)
def test_published_tables_satisfy_every_constraint(spark, loaded, check):
    check(spark, loaded[0], enforce=True)


def test_revenue_reconciles_on_loaded_warehouse(spark, loaded):
    assert {
        row.ok for row in retail.revenue_reconciliation(spark, loaded[0]).collect()
    } == {True}


def test_quarantine_records_reject_reason_and_keeps_all_conflicting_rows(loaded):
    rejected_accounts_df = loaded[1]["ledger"].read("accounts_quarantine")
    assert to_multiset(
        rejected_accounts_df.select("account_id", "reject_reason", "reject_column")
    ) == {
        (2, "key_conflict", "account_id"): 3,
        (5, "key_conflict", "account_id"): 2,
        (4, "missing_value", "account_type"): 1,
    }
    null_key_df = (
        loaded[1]["clinic"]
        .read("appointment_events_quarantine")
        .filter("event_id IS NULL")
    )
    assert to_multiset(null_key_df.select("reject_reason", "reject_column")) == {
        ("missing_value", "event_id"): 4
    }


def test_uncastable_value_is_quarantined_with_raw_text(loaded):
    rejected_row = (
        loaded[1]["clinic"].read("patients_quarantine").filter("patient_id = 8").first()
    )
    assert (rejected_row.reject_reason, rejected_row.reject_column) == (
        "unfit_value",
        "birth_year",
    )
    assert '"birth_year":"1984.0"' in rejected_row.reject_record
    assert dict(loaded[1]["clinic"].read("patients").dtypes)["birth_year"] == "int"


def read_published(spark, warehouse, name):
    """Read a table or view from the current ledger release, as a new SQL reader would see it."""
    return spark.table(f"{open_dataset(spark, warehouse, LEDGER).namespace}.{name}")


def read_net_amount(spark, warehouse):
    return str(
        read_published(spark, warehouse, "signed_amounts")
        .filter("measure = 'net'")
        .first()
        .value
    )


def test_reload_reverts_appends_without_affecting_open_readers(
    spark, sample, warehouse
):
    first_release = load_dataset(spark, sample, LEDGER, warehouse)
    original_rows = first_release.read("transactions").collect()
    new_rows = [(None, 1, None, Decimal(5), "credit", "2025-07-01", "completed")]
    append_validated(
        first_release.store,
        TRANSACTIONS,
        create_literal_df(spark, new_rows, TRANSACTIONS.schema),
    )
    after_append_df = read_published(spark, warehouse, "transactions")
    assert read_net_amount(spark, warehouse) == "3656.10"

    second_release = load_dataset(spark, sample, LEDGER, warehouse)
    assert_same_rows(read_published(spark, warehouse, "transactions"), original_rows)
    assert read_net_amount(spark, warehouse) == "3651.10"
    assert second_release.table("transactions").max_key == 10
    assert (
        open_release(first_release).sql("FROM transactions SELECT *").count(),
        after_append_df.count(),
    ) == (10, 11)


def test_sql_insert_cannot_modify_release(spark, loaded):
    row = "(900, 1, NULL, 5.00, 'credit', '2025-07-01', 'completed')"
    with pytest.raises(AnalysisException, match="view"):
        open_release(loaded[1]["ledger"]).sql(f"INSERT INTO transactions VALUES {row}")


def test_readers_see_consistent_release_after_each_ddl_statement(
    spark, sample, tmp_path, warehouse, monkeypatch
):
    load_dataset(spark, sample, LEDGER, warehouse)
    subset_root = write_extracts(
        tmp_path / "in",
        **SAMPLE_ROWS | {"ledger_accounts": SAMPLE_ROWS["ledger_accounts"][:1]},
    )
    original_sql = spark.sql
    observed_counts = []
    pending_crashes = [SimulatedCrash]

    def get_row_counts():
        return tuple(
            read_published(spark, warehouse, name).count()
            for name in ("accounts", "transactions_typed")
        )

    def run_and_record_counts(statement):
        result = original_sql(statement)
        if statement.startswith(("CREATE", "DROP", "ALTER")):
            observed_counts.append(get_row_counts())
            if ".merchants" in statement and pending_crashes:
                raise pending_crashes.pop()
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_and_record_counts)
        with pytest.raises(SimulatedCrash):
            load_dataset(spark, subset_root, LEDGER, warehouse)
        load_dataset(spark, subset_root, LEDGER, warehouse)
    assert set(observed_counts) == {(3, 10)} and len(observed_counts) > 10
    assert get_row_counts() == (1, 4)


def test_session_stays_pinned_to_release_when_other_jobs_run(
    spark, sample, awkward, loaded, warehouse
):
    load_dataset(spark, sample, LEDGER, warehouse)
    try:
        use_dataset(spark, warehouse, "ledger")
        ledger.signed_amounts(spark, loaded[0])
        ledger.signed_amounts(spark, awkward)
        ledger.load_ledger(spark, awkward)
        assert (
            spark.sql(
                "SELECT * FROM transactions_typed JOIN accounts USING (account_id)"
            ).count()
            == 10
        )
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_rejected_load_leaves_previous_release_intact(
    spark, sample, awkward, warehouse
):
    load_dataset(
        spark,
        sample,
        LEDGER,
        warehouse,
        strict=True,
        expected={"net": "3651.1", "ledger_accounts": 3},
    )
    with pytest.raises(
        LoadRejectedError,
        match=r"ledger_accounts: 2 x repeated row.*5 x key_conflict \(account_id\)",
    ):
        load_dataset(spark, awkward, LEDGER, warehouse, strict=True)
    with pytest.raises(LoadRejectedError, match="net is 3651.10, expected 3651.11"):
        load_dataset(spark, sample, LEDGER, warehouse, expected={"net": "3651.11"})
    assert get_dataset_store(spark, warehouse, "ledger").current().number == 1
    assert read_published(spark, warehouse, "transactions_typed").count() == 10


def test_restart_reuses_tables_already_written(spark, sample, warehouse):
    with pytest.raises(SimulatedCrash):
        load_dataset(
            spark, sample, LEDGER, warehouse, before_table=crash_before_transactions
        )
    assert get_dataset_store(spark, warehouse, "ledger").current().tables == {}
    staged_folders = list_data_folders(warehouse, "accounts")

    release = load_dataset(spark, sample, LEDGER, warehouse)
    assert list_data_folders(warehouse, "accounts") == staged_folders
    assert (release.read("accounts").count(), release.read("transactions").count()) == (
        3,
        10,
    )


def test_restart_does_not_reuse_table_when_extract_changed(spark, tmp_path, warehouse):
    root = write_extracts(tmp_path / "in", **SAMPLE_ROWS)
    with pytest.raises(SimulatedCrash):
        load_dataset(
            spark, root, LEDGER, warehouse, before_table=crash_before_transactions
        )
    write_extracts(
        tmp_path / "in",
        **SAMPLE_ROWS | {"ledger_accounts": SAMPLE_ROWS["ledger_accounts"][:1]},
    )
    assert (
        load_dataset(spark, root, LEDGER, warehouse).read("transactions").count() == 4
    )


def test_restart_rewrites_table_when_staged_folder_was_deleted(
    spark, sample, warehouse
):
    with pytest.raises(SimulatedCrash):
        load_dataset(
            spark, sample, LEDGER, warehouse, before_table=crash_before_transactions
        )
    shutil.rmtree(list_data_folders(warehouse, "accounts")[0])
    assert (
        load_dataset(spark, sample, LEDGER, warehouse).read("transactions").count()
        == 10
    )


def test_missing_data_files_fail_load_and_next_run_starts_from_scratch(
    spark, sample, warehouse
):
    with pytest.raises(SimulatedCrash):
        load_dataset(
            spark, sample, LEDGER, warehouse, before_table=crash_before_transactions
        )
    for file in list_data_folders(warehouse, "merchants")[0].glob("*/*.parquet"):
        file.unlink()
    with pytest.raises(IntegrityError, match="ledger_merchants is 0, expected 4"):
        load_dataset(spark, sample, LEDGER, warehouse)
    release = load_dataset(spark, sample, LEDGER, warehouse)
    assert (release.number, release.read("transactions").count()) == (1, 10)


def test_missing_column_fails_instead_of_loading_as_null(spark, tmp_path):
    root = write_extracts(tmp_path, **SAMPLE_ROWS)
    patients_path = tmp_path / "clinic_patients.parquet"
    pq.write_table(pq.read_table(patients_path).drop_columns("city"), patients_path)
    with pytest.raises(ExtractError, match="city"):
        load_dataset(spark, root, CLINIC)


def test_loading_stops_at_first_failed_dataset(spark, tmp_path, warehouse):
    root = write_extracts(tmp_path / "in", **SAMPLE_ROWS)
    Path(root, "ledger_merchants.parquet").unlink()
    with pytest.raises(ExtractError, match="ledger_merchants"):
        load_datasets(spark, root, warehouse)
    release_numbers = {
        name: get_dataset_store(spark, warehouse, name).current().number
        for name in ("clinic", "retail")
    }
    assert release_numbers == {"clinic": 1, "retail": 0}


def test_new_dataset_needs_only_a_declaration_and_loads_independently(
    spark, tmp_path, warehouse
):
    write_extracts(tmp_path / "in", **SAMPLE_ROWS)
    releases = load_datasets(
        spark, write_library(tmp_path / "in"), warehouse, only="library"
    )
    expected_totals = {
        "library_books": "1",
        "library_loans": "1",
        "fees": "2.50",
        "rejected_rows": "2",
    }
    assert releases["library"].notes["control_line"] == expected_totals
    assert spark.table(
        f"{open_release(releases['library']).namespace}.fees"
    ).collect() == [(1, 2.5)]
    assert [folder.name for folder in Path(warehouse).iterdir()] == ["library"]
    assert (
        quality.relation_profiles(spark, warehouse, only="library").first().joined_rows
        == 1
    )
    assert quality.check_types(spark, warehouse, only="library").collect() == []


def test_invalid_view_prevents_publishing(spark, tmp_path, warehouse):
    with pytest.raises(AnalysisException):
        load_datasets(
            spark,
            write_library(
                tmp_path, LIBRARY_DECLARATION.replace("sum(fee)", "sum(fine)")
            ),
            warehouse,
        )
    assert get_dataset_store(spark, warehouse, "library").current().number == 0


def test_unknown_dataset_or_control_name_raises(spark, sample):
    with pytest.raises(ExtractError, match="garden"):
        load_datasets(spark, sample, only="garden")
    with pytest.raises(DeclarationError, match="nett"):
        load_datasets(spark, sample, expected={"nett": 1})
