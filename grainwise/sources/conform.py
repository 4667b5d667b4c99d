"""Cast loosely typed rows to a table's declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grainwise.errors import ExtractError
from grainwise.functions.casts import exact_cast_sql
from grainwise.functions.text import quote_identifiers
from grainwise.model import Table

# Corrupt record column: text readers store the raw text of records they cannot parse here.
MALFORMED_COLUMN = "_malformed"

# Rejection metadata: the reason, the failing column, and the raw record if it could not be parsed or cast.
REASON = "reject_reason"
COLUMN = "reject_column"
RECORD = "reject_record"

EXCERPT_CHARACTERS = 300

_NULL_STRING_SQL = "CAST(NULL AS STRING)"


def require_columns(actual_columns: Sequence[str], table: Table) -> None:
    """Raise ExtractError if any declared column is missing. Column order and extra columns are ignored."""
    if missing := [name for name in table.columns if name not in actual_columns]:
        raise ExtractError(f"the extract of {table.name} lacks the columns {missing}")


def conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns, cast them to their declared types and append the three `reject_` columns.

    The `reject_` columns are null for conforming rows. A value that cannot be cast losslessly is never
    silently nulled or changed: its row is flagged as 'unfit_value' and keeps its raw text.
    """
    require_columns(raw_df.columns, table)
    cast_exprs, failure_exprs = {}, []
    for field in table.schema:
        name, source_type = field.name, raw_df.schema[field.name].dataType
        cast_exprs[name] = exact_cast_sql(name, source_type, field.dataType)
        if source_type != field.dataType:
            failure_exprs.append(
                f"IF(`{name}` IS NOT NULL AND {cast_exprs[name]} IS NULL, '{name}', NULL)"
            )
    failed_column = f"coalesce({', '.join([*failure_exprs, _NULL_STRING_SQL])})"
    malformed_record = (
        MALFORMED_COLUMN if MALFORMED_COLUMN in raw_df.columns else _NULL_STRING_SQL
    )
    raw_json = f"to_json(struct({quote_identifiers(table.columns)}), map('ignoreNullFields', 'false'))"
    return raw_df.selectExpr(
        *(f"{cast_expr} AS `{name}`" for name, cast_expr in cast_exprs.items()),
        f"IF({malformed_record} IS NULL, IF({failed_column} IS NULL, NULL, 'unfit_value'), 'malformed_record') AS {REASON}",
        f"{failed_column} AS {COLUMN}",
        f"coalesce({malformed_record}, IF({failed_column} IS NULL, NULL, {raw_json})) AS {RECORD}",
    )


def find_nonconforming_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the reason, the failing column and an excerpt of each record that `conform_to_schema` rejects."""
    nonconforming_df = conform_to_schema(raw_df, table).filter(f"{REASON} IS NOT NULL")
    return nonconforming_df.selectExpr(
        REASON, COLUMN, f"left({RECORD}, {EXCERPT_CHARACTERS}) AS {RECORD}"
    )


def require_conforming(nonconforming_df: DataFrame, source_name: str) -> None:
    """Raise ExtractError, with an example, if the output of `find_nonconforming_records` is not empty."""
    count, example = nonconforming_df.selectExpr("count(*)", "min(struct(*))").first()
    if count:
        raise ExtractError(
            f"{count} records of {source_name} cannot be read, such as: {example.asDict()}"
        )
