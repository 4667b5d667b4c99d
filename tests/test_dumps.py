"""Test loading and auditing datasets from SQL dumps and other text formats. The malformed scripts are synthetic."""

import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grainwise import (
    ExtractError,
    IntegrityError,
    ledger,
    load_dataset,
    load_datasets,
    quality,
)
from grainwise.datasets.ledger import LEDGER
from grainwise.plans.load import get_dataset_store
from grainwise.sources import extracts, script_blocks
from tests.awkward import EDGE_CASE_ROWS
from tests.sample import SAMPLE_ROWS
from tests.support import assert_same_rows, get_generated_tables_dir
from tests.test_text_extracts import as_tuple, write

MERCHANT_INSERT_PREFIX = (
    "INSERT INTO merchants (merchant_id, merchant_name, category) VALUES"
)


def build_insert_statement(table, rows_by_table):
    values = ",  -- it's another row (or so; $$\n".join(
        map(as_tuple, rows_by_table[LEDGER.full_name(table)])
    )
    return f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES\n{values};\n"


def build_dump(rows_by_table):
    ddl = f"DROP TABLE IF EXISTS accounts CASCADE;\nCOMMENT ON TABLE accounts IS 'it''s; {MERCHANT_INSERT_PREFIX} (8)';\n"
    do_block = f"DO $$\nBEGIN\n    {MERCHANT_INSERT_PREFIX} (9, 'never', 'run');\n    RAISE NOTICE 'it;\nEND $$;\n"
    return ddl + do_block.join(
        build_insert_statement(table, rows_by_table)
        for table in reversed(LEDGER.tables)
    )


def parse_script_rows(script):
    """Parse a SQL script token by token and return the inserted rows for each table."""
    tokens = re.findall(
        r"(?:'[^']*')+|--[^\n]*|\$\$.*?\$\$|[(),;]|-?[\w.]+", script, re.DOTALL
    )
    rows_by_table, statement = {table.name: [] for table in LEDGER.tables}, []
    for token in tokens:
        if token == ";":
            if statement and statement[0].lower() == "insert":
                table = LEDGER.table(statement[2].lower())
                paren_indices = [
                    index for index, text in enumerate(statement) if text in "()"
                ]
                paren_pairs = zip(paren_indices[::2], paren_indices[1::2], strict=True)
                columns, *tuples = (
                    statement[start + 1 : end] for start, end in paren_pairs
                )
                for values in tuples:
                    record = dict(zip(columns, values, strict=True))
                    rows_by_table[table.name].append(
                        tuple(
                            parse_token(record.get(name, "NULL"))
                            for name in table.columns
                        )
                    )
            statement = []
        elif token != "," and not token.startswith("--"):
            statement.append(token)
    return rows_by_table


def parse_token(token):
    if token.startswith("'"):
        return token[1:-1].replace("''", "'")
    return None if token.upper() == "NULL" else Decimal(token)


def is_iso_date(text):
    try:
        return bool(
            re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def expected_findings(rows_by_table):
    finding_counts = Counter()
    key_counts = {
        name: Counter(row[0] for row in table_rows)
        for name, table_rows in rows_by_table.items()
    }
    for table in LEDGER.tables:
        for row in rows_by_table[table.name]:
            for field, value in zip(table.fields, row, strict=True):
                rules = {
                    "missing_value": value is None and field.required,
                    "repeated_key": value is not None
                    and field.name == table.key
                    and key_counts[table.name][value] > 1,
                    "orphan": value is not None
                    and field.parent
                    and value not in key_counts[field.parent],
                    "invalid_date": value is not None
                    and field.holds
                    and not is_iso_date(value),
                }
                finding_counts.update(
                    (table.name, row[0], field.name, rule)
                    for rule, is_violated in rules.items()
                    if is_violated
                )
    return [(*finding, count) for finding, count in finding_counts.items()]


@pytest.fixture(scope="module")
def generated_rows():
    lines = pq.read_table(
        f"{get_generated_tables_dir('sf0.01')}/dump_lines.parquet"
    ).sort_by("line_no")
    return parse_script_rows("\n".join(lines["line"].to_pylist()))


def test_load_dump_matches_valid_rows_from_reference_parser(
    spark, generated_rows, monkeypatch
):
    monkeypatch.setattr(script_blocks, "BLOCK_PIECES", 3)
    published_rows = ledger.load_dump(
        spark, get_generated_tables_dir("sf0.01")
    ).collect()
    valid_keys = {}
    for table in LEDGER.tables:
        distinct_rows = set(generated_rows[table.name])
        key_counts = Counter(row[0] for row in distinct_rows)
        valid_rows = [
            row
            for row in distinct_rows
            if key_counts[row[0]] == 1
            and all(
                (
                    not field.required
                    if value is None
                    else not field.parent or value in valid_keys[field.parent]
                )
                for field, value in zip(table.fields, row, strict=True)
            )
        ]
        valid_keys[table.name] = {row[0] for row in valid_rows}
        table_rows = [row for row in published_rows if row.table_name == table.name]
        assert_same_rows(
            [[row[name] for name in table.columns] for row in table_rows], valid_rows
        )
        assert 0 < len(valid_rows) and all(
            row.row_key == row[table.key] for row in table_rows
        )


def test_dump_audit_matches_row_by_row_validation(spark, generated_rows):
    assert_same_rows(
        ledger.audit_text_delivery(spark, get_generated_tables_dir("sf0.01")),
        expected_findings(generated_rows),
    )


@pytest.mark.parametrize("form", ["dump", "scripts", "csv"])
def test_audit_findings_are_consistent_across_formats(spark, tmp_path, form):
    rows_by_table = {
        table.name: EDGE_CASE_ROWS[LEDGER.full_name(table)] for table in LEDGER.tables
    }
    if form == "dump":
        write(tmp_path / "ledger.sql", build_dump(EDGE_CASE_ROWS))
    for table in LEDGER.tables:
        if form == "scripts":
            write(
                tmp_path / f"ledger_{table.name}.sql",
                build_insert_statement(table, EDGE_CASE_ROWS),
            )
        if form == "csv":
            with open(
                tmp_path / f"ledger_{table.name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, quoting=csv.QUOTE_NOTNULL).writerows(
                    [table.columns, *rows_by_table[table.name]]
                )
    assert_same_rows(
        ledger.audit_text_delivery(spark, str(tmp_path)),
        expected_findings(rows_by_table),
    )
    if form == "csv":
        with pytest.raises(IntegrityError, match="breaks its rules"):
            ledger.audit_text_delivery(spark, str(tmp_path), enforce=True)
        assert (
            quality.check_primary_keys(spark, str(tmp_path), only="ledger").count() > 0
        )


def test_dump_in_subdirectory_is_discovered_parsed_once_and_loaded(
    spark, tmp_path, warehouse, monkeypatch
):
    calls, original_read_dump = [], extracts.read_dump
    monkeypatch.setattr(
        extracts,
        "read_dump",
        lambda *args: calls.append(args) or original_read_dump(*args),
    )
    write(tmp_path / "ledger" / "ledger.sql", build_dump(SAMPLE_ROWS))
    expected = {"ledger_merchants": 4, "ledger_transactions": 10, "net": "3651.10"}
    assert list(
        load_datasets(spark, str(tmp_path), warehouse, strict=True, expected=expected)
    ) == ["ledger"]
    assert len(calls) == 1


def test_omitted_column_defaults_to_null(spark, tmp_path, warehouse):
    lines = ["insert into merchants (merchant_id, category)", "values (1, 'a');"]
    lines += [f"{MERCHANT_INSERT_PREFIX} (2, 'two", "lines', 'b')"]
    pq.write_table(
        pa.table({"line_no": [-5, 0, 9, 10**12], "line": lines}),
        tmp_path / "dump_lines.parquet",
    )
    assert [
        row.merchant_name
        for row in ledger.load_dump(spark, str(tmp_path), warehouse).collect()
    ] == ["two\nlines"]
    quarantined_row = (
        get_dataset_store(spark, warehouse, "ledger")
        .current()
        .read("merchants_quarantine")
        .first()
    )
    assert (quarantined_row.merchant_id, quarantined_row.reject_reason) == (
        1,
        "missing_value",
    )


def test_malformed_dump_fails_without_publishing(spark, tmp_path, warehouse):
    invalid_statements = [
        f"{MERCHANT_INSERT_PREFIX} (7, 'short');",
        f"{MERCHANT_INSERT_PREFIX} (7.5, 'a', 'b');",
        "INSERT INTO branches (branch_id) VALUES (1);",
        f"/* note */ {MERCHANT_INSERT_PREFIX} (7, 'a', 'b');",
        "COPY public.merchants FROM stdin;",
    ]
    write(
        tmp_path / "ledger.sql",
        "\n".join(
            [
                build_dump(SAMPLE_ROWS),
                "SELECT 'INSERT INTO merchants';",
                *invalid_statements,
            ]
        ),
    )
    with pytest.raises(ExtractError, match=f"^{len(invalid_statements)} records"):
        load_dataset(spark, str(tmp_path), LEDGER, warehouse)
    assert get_dataset_store(spark, warehouse, "ledger").current().number == 0
