"""Read delimited text as string columns with Spark's CSV reader, without schema inference."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from grainwise.errors import ExtractError
from grainwise.model import Table
from grainwise.session import materialize
from grainwise.sources.conform import MALFORMED_COLUMN, require_columns

# Embedded quotes are escaped by doubling, so only an odd number of consecutive quotes closes a field.
_ENDS_IN_CLOSING_QUOTE = r'(?<!")(?:"")*+"\s*\z'


def _read_raw_records(
    spark: SparkSession, path: str, separator: str, line_breaks: bool
) -> DataFrame:
    """Read one string column per header field, followed by `_malformed`."""
    options = {
        "sep": separator,
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        # This defaults to NUL, which makes the reader drop NUL characters from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "unescapedQuoteHandling": "RAISE_ERROR",
        # By default, quoted empty strings are also read as null. Use a sentinel that no field can match.
        "nullValue": uuid.uuid4().hex,
    }
    if line_breaks:
        # Without `lineSep`, the reader detects the line ending from a file's first line and uses it for all records.
        options |= {"multiLine": True, "lineSep": "\n"}
    header = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, MALFORMED_COLUMN)]
    )
    return spark.read.options(
        **options, columnPruning=False, columnNameOfCorruptRecord=MALFORMED_COLUMN
    ).csv(path, schema)


def _get_field_at(records: DataFrame, index: int) -> Column:
    """Return the column at `index` in the header, quoting its name because it may contain any character."""
    return records["`" + records.columns[:-1][index].replace("`", "``") + "`"]


def _get_header_names(records: DataFrame) -> list[str]:
    header = records.columns[:-1]
    return [*header[:-1], *(name.removesuffix("\r") for name in header[-1:])]


def _select_declared_columns(
    records: DataFrame, table: Table, line_breaks: bool
) -> DataFrame:
    header_names = _get_header_names(records)
    records = records.toDF(*header_names, MALFORMED_COLUMN).withColumn(
        MALFORMED_COLUMN, btrim(MALFORMED_COLUMN, lit("\r\n"))
    )

    def strip_trailing_cr(name: str) -> Column:
        if not line_breaks or name != header_names[-1]:
            return records[name]
        return when(records[name] != "\r", regexp_replace(name, r"\r\z", "")).alias(
            name
        )

    is_blank_line = _get_field_at(records, 0).eqNullSafe("\r") & records[
        MALFORMED_COLUMN
    ].eqNullSafe("")
    return records.filter(~is_blank_line).select(
        *map(strip_trailing_cr, table.columns), MALFORMED_COLUMN
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files with a header as string columns, to be cast by `conform_to_schema`.

    Columns are matched by name. Only the first record of each file is treated as a header. Each record may end
    in LF or CRLF, so a trailing carriage return is stripped from the last field. Embedded quotes are escaped by
    doubling. An unquoted empty field is null and a quoted one is an empty string; whitespace is preserved. The
    raw text of a record with the wrong number of fields is stored in the `_malformed` column.

    A load scans its input more than once, so the parsed records are materialized to scratch space.

    Args:
        line_breaks: whether quoted fields may contain line breaks. If true, each file is read by a single
            task; otherwise, large files are split across tasks.

    Raises:
        ExtractError: if headers differ between files, or if record boundaries are unreliable because of an
            unescaped quote inside a quoted field or an unterminated quote in the last field.
    """
    try:
        records = _read_raw_records(spark, path, separator, line_breaks)
        observation = Observation()
        require_columns(_get_header_names(records), table)
        has_multiline_last_field = (
            _get_field_at(records, -1).contains("\n")
            & records[MALFORMED_COLUMN].isNull()
        )
        observed_df = records.observe(
            observation, count_if(has_multiline_last_field).alias("run_on")
        )
        parsed_df = materialize(
            _select_declared_columns(observed_df, table, line_breaks)
        )
    except (Py4JJavaError, PySparkException) as error:
        if not any(
            marker in str(error)
            for marker in ("TextParsingException", "CSV header does not conform")
        ):
            raise
        raise ExtractError(
            f"{path} has a stray quote, or files whose headers differ"
        ) from error
    if observation.get["run_on"]:
        _require_closed_quotes(records, has_multiline_last_field, path)
    return parsed_df


def _find_files_by_last_row(df: DataFrame, condition: Column) -> DataFrame:
    """Return the path, as `file`, of each scanned file whose last row satisfies `condition`."""
    row_position = struct("_metadata.file_block_start", monotonically_increasing_id())
    flagged_df = df.select(
        col("_metadata.file_path").alias("file"),
        row_position.alias("place"),
        condition.alias("meets"),
    )
    return (
        flagged_df.groupBy("file")
        .agg(max_by("meets", "place").alias("meets"))
        .filter("meets")
        .select("file")
    )


def _require_closed_quotes(
    records: DataFrame, has_multiline_last_field: Column, path: str
) -> None:
    """Raise ExtractError if a file ends inside a quoted field.

    Spark's reader treats end of file as a closing quote, which would merge all remaining records into one field.
    """
    lines = records.sparkSession.read.text(path).filter(col("value").rlike(r"\S"))
    files_without_closing_quote = _find_files_by_last_row(
        lines, ~col("value").rlike(_ENDS_IN_CLOSING_QUOTE)
    )
    if (
        corrupt_file := _find_files_by_last_row(records, has_multiline_last_field)
        .intersect(files_without_closing_quote)
        .first()
    ):
        raise ExtractError(
            f"{corrupt_file.file} has a stray quote that is never closed"
        )
