"""Sorting, pagination and top-k. Strings sort by their UTF-8 bytes, and null ordering is configurable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from grainwise.operators.numbering import with_row_number

# Pages that end within this many rows use a top-k instead of a full sort.
SHALLOW_PAGE_ROWS = 10_000


@dataclass(frozen=True)
class Descending:
    """Marks a sort key, given as a column name or 1-based position, as descending."""

    column: str | int


SortKey = str | int | Descending


def build_sort_order(
    rows: DataFrame, sort_keys: Sequence[SortKey], nulls: str = "high"
) -> list[Column]:
    """Build sort expressions for keys given as column names or 1-based positions.

    With `nulls="high"`, nulls sort last in ascending order and first in descending order. "low" is the
    reverse and matches Spark's default.
    """
    if nulls not in ("high", "low"):
        raise ValueError(f"nulls must be 'high' or 'low', not {nulls!r}")
    ascending, descending = (
        (asc_nulls_last, desc_nulls_first)
        if nulls == "high"
        else (asc_nulls_first, desc_nulls_last)
    )

    def resolve_name(column: str | int) -> str:
        if isinstance(column, str):
            return column
        if not 1 <= column <= len(rows.columns):
            raise ValueError(
                f"sort position {column} is not between 1 and {len(rows.columns)}"
            )
        return rows.columns[column - 1]

    return [
        (
            descending(resolve_name(key.column))
            if isinstance(key, Descending)
            else ascending(resolve_name(key))
        )
        for key in sort_keys
    ]


def page(
    rows: DataFrame, sort_keys: Sequence[SortKey], limit: int, offset: int = 0
) -> DataFrame:
    """Return rows `offset + 1` through `offset + limit`, with their `position` in the global sort order.

    End `sort_keys` with a unique column as a tiebreaker, or consecutive pages may overlap.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset cannot be negative")
    order = build_sort_order(rows, sort_keys)
    end = offset + limit
    if end <= SHALLOW_PAGE_ROWS:
        position = row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = rows.orderBy(*order).limit(end).withColumn("position", position)
    else:
        numbered_df = with_row_number(rows, order)
    return numbered_df.filter(col("position").between(offset + 1, end)).select(
        "position", *rows.columns
    )


def top_n_per_group(
    rows: DataFrame, by: str, sort_keys: Sequence[SortKey], places: int
) -> DataFrame:
    """Return the top `places` rows of each group, with their `position`.

    Spark pushes window group limits of up to 1,000 rows below the shuffle, so hot groups add no cost. For
    larger limits, each group's top rows are first selected within each input partition.
    """
    order = build_sort_order(rows, sort_keys)

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("position", position).filter(col("position") <= places)

    if places > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_n(
            rows.withColumn("_origin", spark_partition_id()), by, "_origin"
        ).drop("_origin")
    return select_top_n(rows, by)
