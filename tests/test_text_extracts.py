"""Tests for reading CSV files and SQL INSERT scripts. The malformed records are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from grainwise import ExtractError, IntegrityError
from grainwise.datasets.retail import CATEGORIES, PRODUCTS, RETAIL
from grainwise.plans.typed_load import load_typed
from grainwise.sources import script_blocks
from grainwise.sources.csv_files import read_csv
from grainwise.sources.extracts import read_extract
from grainwise.sources.insert_scripts import read_insert_scripts
from grainwise.sources.store import Store
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import LARGE_DATA_CONF, assert_same_rows, count_spark_jobs, settings

CATEGORY_INSERT_PREFIX = (
    "INSERT INTO categories (category_id, category_name, parent_category_id) VALUES"
)
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}

parametrize_data_size = pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONF], ids=["small", "as if large"]
)


def random_texts(rng, fragments):
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(400)
    ]


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def literal(value):
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value)


def as_tuple(row):
    return f"({', '.join(map(literal, row))})"


def load_script(spark, path):
    raw_df = read_insert_scripts(spark, path, CATEGORIES)
    return load_typed(Store(spark), CATEGORIES, raw_df, strict=True).read("categories")


@parametrize_data_size
def test_csv_preserves_special_characters(spark, tmp_path, session):
    texts = random_texts(
        random.Random(len(session)),
        ['"', '""', "\n", "\n\n", "\r", ",", " ", "\\", "\0", "#", "é"],
    )
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    lines = [
        "category_name,parent_category_id,note,category_id",
        ' 5" disk ,,,-1',
        "#1,,,-2",
    ]
    lines += [f"{field},,extra,{key}" for key, field in enumerate(fields)]
    with settings(spark, session | TINY_SPLITS_CONF):
        raw_df = read_csv(
            spark, write(tmp_path / "a.csv", "\n".join(lines)), CATEGORIES
        )
        release = load_typed(Store(spark), CATEGORIES, raw_df, strict=True)
    expected = [
        (key, text, None)
        for key, text in enumerate(["#1", ' 5" disk ', *texts], start=-2)
    ]
    assert_same_rows(release.read("categories"), expected)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_invalid_csv_records_are_quarantined_with_raw_text(spark, tmp_path, newline):
    lines = [
        "1,a,1,-3.105,1",
        '2,b,1,"3,10",1',
        "3,c,1,99999999.995,1",
        "4,d,1,1.00",
        "5,e,1,1.00,1,9",
        "6,f,1,,1",
    ]
    lines += ["", '8,"never closed,1,1.00,1']
    path = write(
        tmp_path / "a.csv", newline.join([",".join(PRODUCTS.columns), *lines, ""])
    )
    release = load_typed(Store(spark), PRODUCTS, read_csv(spark, path, PRODUCTS))
    assert dict(
        release.read("products").select("product_id", "unit_price").collect()
    ) == {1: Decimal("-3.11"), 6: None}
    rejected_by_id = {
        row.product_id: row for row in release.read("products_quarantine").collect()
    }
    assert {key: row.reject_reason for key, row in rejected_by_id.items()} == {
        2: "unfit_value",
        3: "unfit_value",
        4: "malformed_record",
        5: "malformed_record",
        8: "malformed_record",
    }
    assert "3,10" in rejected_by_id[2].reject_record
    assert rejected_by_id[4].reject_record == "4,d,1,1.00"


def test_csv_header_must_include_all_declared_columns(spark, tmp_path):
    with pytest.raises(ExtractError, match="parent_category_id"):
        read_csv(
            spark,
            write(tmp_path / "a.csv", "category_id,category_name\n1,a\n"),
            CATEGORIES,
        )


def test_csv_files_with_different_headers_fail_instead_of_swapping_columns(
    spark, tmp_path
):
    write(
        tmp_path / "all.csv" / "a.csv",
        "category_id,category_name,parent_category_id\n1,a,2\n",
    )
    write(
        tmp_path / "all.csv" / "b.csv",
        "parent_category_id,category_name,category_id\n1,a,2\n",
    )
    with pytest.raises(ExtractError, match="headers differ"):
        read_extract(spark, str(tmp_path / "all.csv"), RETAIL, CATEGORIES)


@pytest.mark.parametrize(
    "records", ['1,"g"h,\n', '1,"open,\n' + "2,b,\n" * 50 + '3,"c",\n']
)
def test_csv_stray_quote_fails_instead_of_dropping_records(spark, tmp_path, records):
    path = write(
        tmp_path / "a.csv", "category_id,category_name,parent_category_id\n" + records
    )
    with pytest.raises(ExtractError, match="stray quote"):
        read_extract(spark, path, RETAIL, CATEGORIES)


@pytest.mark.parametrize("ending", ["", "\n", "\r\n\r\n", '""\n'])
def test_csv_unterminated_last_field_fails_instead_of_dropping_records(
    spark, tmp_path, ending
):
    header = "category_id,parent_category_id,category_name\n"
    write(tmp_path / "all.csv" / "sound.csv", header + '1,,"two\nlines"\n')
    write(
        tmp_path / "all.csv" / "damaged.csv",
        header + '2,,"open\n' + "3,,b\n" * 900 + f"4,,{ending}",
    )
    with settings(spark, TINY_SPLITS_CONF), pytest.raises(
        ExtractError, match="damaged.csv has a stray quote"
    ):
        read_csv(spark, str(tmp_path / "all.csv"), CATEGORIES)


def test_csv_accepts_quoted_multiline_last_field(spark, tmp_path):
    notes = ['"a\nb"', '"a\n"\r\n\n', '"a\n""b"""\n', '"a\nb"\n2,bare,,5" disk\n']
    for file_index, note in enumerate(notes):
        write(
            tmp_path / "all.csv" / f"{file_index}.csv",
            f"{','.join(CATEGORIES.columns)},misc. `note`\n1,a,,{note}",
        )
    raw_df = read_csv(spark, str(tmp_path / "all.csv"), CATEGORIES)
    assert_same_rows(
        raw_df, [("1", "a", None, None)] * len(notes) + [("2", "bare", None, None)]
    )


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("first_ending", ["\n", "\r\n"])
def test_csv_accepts_mixed_line_endings_and_quarantines_repeated_header(
    spark, tmp_path, first_ending, line_breaks
):
    header = "category_id,parent_category_id,category_name"
    text = f'{header}{first_ending}1,,a\r\n2,,b\n3,,"c"\r\n4,,\r\n5,,""\r\n{header}\n6,, d \r\n'
    raw_df = read_csv(
        spark, write(tmp_path / "a.csv", text), CATEGORIES, line_breaks=line_breaks
    )
    release = load_typed(Store(spark), CATEGORIES, raw_df)
    names = ["a", "b", "c", None, "", " d "]
    assert_same_rows(
        release.read("categories"),
        [(key, name, None) for key, name in enumerate(names, start=1)],
    )
    assert [
        row.reject_reason for row in release.read("categories_quarantine").collect()
    ] == ["unfit_value"]


def test_csv_quoted_line_break_adds_no_spark_jobs(spark, tmp_path):
    def count_read_jobs(category_name):
        path = write(
            tmp_path / f"{len(category_name)}.csv",
            f"{','.join(CATEGORIES.columns)}\n1,{category_name},\n",
        )
        return count_spark_jobs(
            spark, lambda: read_csv(spark, path, CATEGORIES).collect()
        )

    assert count_read_jobs('"two\nlines"') == count_read_jobs("one") <= 3


@pytest.mark.parametrize(
    ("session", "pieces"), [({}, 1), (LARGE_DATA_CONF, 7)], ids=["small", "as if large"]
)
def test_scripts_round_trip_across_arbitrary_split_boundaries(
    spark, tmp_path, monkeypatch, session, pieces
):
    monkeypatch.setattr(script_blocks, "BLOCK_PIECES", pieces)
    rng = random.Random(len(session))
    fragments = [
        "'",
        "''",
        ";\n",
        ";",
        "--",
        "$$",
        "((",
        "\n",
        "),(",
        "\\",
        " NULL ",
        CATEGORY_INSERT_PREFIX,
        "é",
    ]
    texts = random_texts(rng, fragments)
    rows = [(key, text, rng.choice([None, -key])) for key, text in enumerate(texts)]
    comments = [
        "",
        "",
        "-- plain\n",
        "-- it's;\n",
        "-- 'a' ; 'b';\n",
        "--\n",
        "-- (1, 'x), ($$\n",
    ]
    for file_index in range(2):
        file_rows = rows[file_index::2]
        statements = [
            f"{rng.choice(comments)}{CATEGORY_INSERT_PREFIX}\n"
            + f", {rng.choice(comments)}".join(
                map(as_tuple, file_rows[start : start + 3])
            )
            + rng.choice([";\n", ";\n", "; ", "; -- done;\n"])
            for start in range(0, len(file_rows), 3)
        ]
        write(tmp_path / "scripts" / f"{file_index}.sql", "".join(statements))
    with settings(spark, session | TINY_SPLITS_CONF):
        assert_same_rows(load_script(spark, str(tmp_path / "scripts")), rows)


def test_long_statement_does_not_cause_stack_overflow(spark, tmp_path):
    rows = [(0, "'" * 20_000, None), *((key, "name", 0) for key in range(1, 20_000))]
    path = write(
        tmp_path / "a.sql", f"{CATEGORY_INSERT_PREFIX} {','.join(map(as_tuple, rows))};"
    )
    assert_same_rows(load_script(spark, path), rows)


def test_each_statement_has_its_own_column_list(spark, tmp_path):
    script = (
        "insert into public.\"categories\"(\"category_name\",category_id)values('a',1),('b','2');\r\n"
        "INSERT INTO Categories (PARENT_CATEGORY_ID, category_id, category_name) VALUES (null, 3, 'c'), (+1, 4, 'd')"
    )
    loaded_df = load_script(spark, write(tmp_path / "a.sql", script))
    assert_same_rows(
        loaded_df, [(1, "a", None), (2, "b", None), (3, "c", None), (4, "d", 1)]
    )


def test_strict_load_rejects_every_invalid_statement(spark, tmp_path):
    invalid_scripts = [
        f"{CATEGORY_INSERT_PREFIX} (1, 'too short');",
        f"{CATEGORY_INSERT_PREFIX} (1, 'too long', 2, 3);",
        f"{CATEGORY_INSERT_PREFIX} (1, bare, NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 'no' 'comma', NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 'a', NULL) (2, 'b', NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 1.2.3e, NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, ..., NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, +, NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 2025-02-10, NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, $$a$$, NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 'a', NULL),;",
        f"{CATEGORY_INSERT_PREFIX};",
        "INSERT INTO categories (category_id, category_name);",
        "INSERT INTO categories VALUES (1, 'a', NULL);",
        f"{CATEGORY_INSERT_PREFIX} (1, 'cut off', NU",
        f"{CATEGORY_INSERT_PREFIX} (1.5, 'fraction', NULL);",
        f"{CATEGORY_INSERT_PREFIX} (99999999999999999999, 'too wide', NULL);",
        "INSERT INTO categories (category_id, category_name, colour) VALUES (1, 'a', 'red');",
        "INSERT INTO categories (category_id, category_name, category_id) VALUES (1, 'a', 1);",
        "INSERT INTO other (category_id, category_name) VALUES (1, 'a');",
        "INSRT INTO categories (category_id, category_name) VALUES (1, 'a');",
    ]
    for file_index, script in enumerate(invalid_scripts):
        write(tmp_path / f"{file_index}.sql", script)
    with pytest.raises(
        IntegrityError, match=f"^{len(invalid_scripts)} records do not fit"
    ):
        load_script(spark, str(tmp_path))


def test_script_with_unterminated_string_literal_fails(spark, tmp_path):
    with pytest.raises(ExtractError, match="ends inside"):
        load_script(
            spark,
            write(
                tmp_path / "a.sql", f"{CATEGORY_INSERT_PREFIX} (1, 'unclosed, NULL);\n"
            ),
        )


def test_single_line_statement_is_read_by_multiple_tasks(spark, tmp_path, as_if_large):
    path = write(
        tmp_path / "a.sql",
        f"{CATEGORY_INSERT_PREFIX} {','.join(as_tuple((key, 'name', 0)) for key in range(200_000))};",
    )
    raw_df = read_insert_scripts(spark, path, CATEGORIES).filter("_malformed IS NULL")
    partition_row_counts = [
        row["count"] for row in raw_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_row_counts) == 200_000 and max(partition_row_counts) < 100_000
