"""Read rows that are delivered as `INSERT INTO t (columns) VALUES (...), (...);` scripts.

The scripts are parsed as data and never executed. Numbers and NULL are unquoted; strings are single-quoted,
with embedded quotes doubled and no other escapes. Statements are parsed block by block, and each block
needs only the statement's header, so a single INSERT may contain an entire table.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    get,
    lag,
    last,
    lead,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from grainwise.functions.text import fold_case, unquote
from grainwise.model import Dataset, Table
from grainwise.operators.reshape import union_by_position
from grainwise.session import materialize
from grainwise.sources.conform import (
    MALFORMED_COLUMN,
    require_conforming,
    find_nonconforming_records,
)
from grainwise.sources.script_blocks import QUOTED_PATTERN, read_script_blocks

_STATEMENT_PATTERN = rf"\G((?:[^';]++|{QUOTED_PATTERN})*+);"
_TO_NEXT_PAREN_PATTERN = rf"(?=\S)(?:[^')]++|{QUOTED_PATTERN})*+\)?"
_VALUE_PATTERN = rf"(?:{QUOTED_PATTERN})++|(?i:NULL)|[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
_TUPLE_PATTERN = (
    rf"\s*+\(\s*+(?:{_VALUE_PATTERN})(?:\s*+,\s*+(?:{_VALUE_PATTERN}))*+\s*+\)\z"
)
_INSERT_HEADER_PATTERN = (
    r'\A(?i:INSERT\s++INTO)\s++(?:"?\w++"?\.)?"?(\w++)"?\s*+\(([^()\']*+)\)\z'
)
# Statements that may contain rows. If they fail to parse, they must not be silently skipped along with the DDL.
_MAY_CONTAIN_ROWS_PATTERN = r"\A(?i:INSERT\b|COPY\b|/\*)"


def _split_statements(blocks: DataFrame) -> DataFrame:
    """Split blocks into statement fragments, one row per statement and block that it spans.

    `head` is the statement up to its first closing parenthesis, and `body` is the part of the remainder in this block.
    `is_first` is true if the body directly follows the head, and `goes_on` if the statement continues in the next block.
    """
    fragments = regexp_extract_all(concat("text", lit(";")), lit(_STATEMENT_PATTERN), 1)
    last_fragment = regexp_replace(element_at("parts", -1), r"\A\s++", "")
    last_header = regexp_extract(last_fragment, _TO_NEXT_PAREN_PATTERN, 0)
    last_statement = struct(
        last_header.alias("head"),
        (last_header == last_fragment).alias("is_bare"),
        size("parts").alias("parts"),
    )
    block_keys = ["file", "split", "block"]
    blocks = materialize(
        blocks.select(*block_keys, fragments.alias("parts")).withColumn(
            "last", last_statement
        )
    )

    file_window = Window.partitionBy("file").orderBy("split", "block")
    started_statement = when(
        (col("last.parts") > 1) | (row_number().over(file_window) == 1), col("last")
    )
    block_context_df = blocks.select(
        *block_keys, started_statement.alias("begun")
    ).select(
        *block_keys,
        last("begun.head", True)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried_head"),
        lag("begun.is_bare").over(file_window).eqNullSafe(True).alias("after_head"),
        lead("block").over(file_window).isNotNull().alias("has_next"),
    )
    is_continuation = (col("number") == 0) & col("carried_head").isNotNull()
    fragment_header = regexp_extract("part", _TO_NEXT_PAREN_PATTERN, 0)
    fragment_body = regexp_replace("part", rf"\A\s*+{_TO_NEXT_PAREN_PATTERN}", "")
    return (
        blocks.join(block_context_df, block_keys)
        .select(
            "carried_head",
            "after_head",
            "has_next",
            "last",
            posexplode("parts").alias("number", "part"),
        )
        .select(
            when(is_continuation, col("carried_head"))
            .otherwise(fragment_header)
            .alias("head"),
            when(is_continuation, col("part")).otherwise(fragment_body).alias("body"),
            (~is_continuation | col("after_head")).alias("is_first"),
            (col("has_next") & (col("number") == col("last.parts") - 1)).alias(
                "goes_on"
            ),
        )
        .filter(col("head") != "")
    )


def _read_tuples(
    blocks: DataFrame, tables: Mapping[str, Table], skip_others: bool
) -> DataFrame:
    """Return one row per tuple: its `table` and `tokens` in schema order, with raw text in `_malformed` if invalid."""
    statements_df = _split_statements(blocks)
    if skip_others:
        statements_df = statements_df.filter(
            col("head").rlike(_MAY_CONTAIN_ROWS_PATTERN)
        )

    def build_table_struct(table: Table) -> Column:
        return struct(
            lit(table.name).alias("name"), lit(table.columns).alias("columns")
        )

    table_lookup = create_map(
        *chain(
            *((lit(name), build_table_struct(table)) for name, table in tables.items())
        )
    )
    has_no_tuples = col("is_first") & ~col("goes_on") & ~col("body").rlike(r"\S")
    raw_tuples = when(has_no_tuples, lit([""])).otherwise(
        regexp_extract_all("body", lit(_TO_NEXT_PAREN_PATTERN), 0)
    )
    resolved_df = statements_df.select(
        "*",
        try_element_at(
            table_lookup, fold_case(regexp_extract("head", _INSERT_HEADER_PATTERN, 1))
        ).alias("table"),
        split(
            fold_case(
                regexp_replace(
                    regexp_extract("head", _INSERT_HEADER_PATTERN, 2), r'[\s"]', ""
                )
            ),
            ",",
        ).alias("listed"),
    )
    column_positions = transform(
        "table.columns", lambda name: (array_position("listed", name) - 1).cast("int")
    )
    has_valid_column_list = size(array_intersect("listed", "table.columns")) == size(
        "listed"
    )
    tuples_df = resolved_df.withColumns(
        {
            "places": column_positions,
            "width": when(has_valid_column_list, size("listed")),
        }
    ).select(
        "head",
        "is_first",
        "table.name",
        "places",
        "width",
        posexplode(raw_tuples).alias("number", "item"),
    )

    raw_tuple = col("item")
    is_first_tuple = col("is_first") & (col("number") == 0)
    is_well_formed = when(
        is_first_tuple, raw_tuple.rlike(rf"\A(?i:VALUES){_TUPLE_PATTERN}")
    ).otherwise(raw_tuple.rlike(rf"\A,{_TUPLE_PATTERN}"))
    is_valid = is_well_formed & col("width").eqNullSafe(size("values"))
    return tuples_df.withColumn(
        "values", regexp_extract_all(raw_tuple, lit(_VALUE_PATTERN), 0)
    ).select(
        col("name").alias("table"),
        array(
            *(
                get("values", get("places", index))
                for index in range(_max_column_count(tables))
            )
        ).alias("tokens"),
        when(~is_valid, concat_ws(" ", "head", raw_tuple)).alias(MALFORMED_COLUMN),
    )


def _max_column_count(tables: Mapping[str, Table]) -> int:
    return max(len(table.columns) for table in tables.values())


def _tuples_to_columns(tuples_df: DataFrame, table: Table) -> DataFrame:
    def parse_token(token: Column) -> Column:
        value = when(token.startswith("'"), unquote(token, "'")).when(
            fold_case(token) != "null", token
        )
        return when(col(MALFORMED_COLUMN).isNull(), value)

    columns = (
        parse_token(get("tokens", index)).alias(name)
        for index, name in enumerate(table.columns)
    )
    return tuples_df.select(*columns, MALFORMED_COLUMN)


def read_insert_scripts(
    spark: SparkSession, path: str, table: Table, *aliases: str
) -> DataFrame:
    """Read the rows that scripts insert into one table, as string columns for `conform_to_schema` to cast.

    Values are mapped to columns using each statement's column list, and omitted columns are null. Other
    statements and unparseable tuples are returned as raw text in the `_malformed` column. An unterminated
    quote raises ExtractError.

    Args:
        aliases: alternative names that the scripts may use for the table.
    """
    tuples_df = _read_tuples(
        read_script_blocks(spark, path),
        dict.fromkeys((table.name, *aliases), table),
        skip_others=False,
    )
    return _tuples_to_columns(tuples_df, table)


def read_dump(blocks: DataFrame, dataset: Dataset) -> dict[str, DataFrame]:
    """Parse the blocks of a SQL dump once and return each table of the dataset as string columns.

    DDL, comments and `$$` bodies are skipped. Dumps are generated by the database, so any error indicates
    corruption: a malformed tuple, a nonconforming value or an insert into an undeclared table raises ExtractError.
    """
    tables_by_name = {
        name: table
        for table in dataset.tables
        for name in (table.name, dataset.full_name(table))
    }
    tuples_df = materialize(
        _read_tuples(blocks, tables_by_name, skip_others=True).fillna(
            dataset.tables[0].name, "table"
        )
    )
    table_dfs = {
        table.name: _tuples_to_columns(
            tuples_df.filter(col("table") == table.name), table
        )
        for table in dataset.tables
    }
    require_conforming(
        union_by_position(
            find_nonconforming_records(table_dfs[table.name], table)
            for table in dataset.tables
        ),
        dataset.name,
    )
    return table_dfs
