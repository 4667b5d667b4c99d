"""Union, label and unpivot results from several tables or measures into a single report."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from grainwise.functions.text import quote_literal


def union_by_position(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates. Column names come from the first DataFrame."""
    return reduce(DataFrame.union, dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal string column to `rows` for each label."""
    return rows.selectExpr(
        *(f"{quote_literal(text)} AS {name}" for name, text in labels.items()), "*"
    )


def unpivot_measures(
    measures: DataFrame, value_type: str, name: str = "metric", value: str = "value"
) -> DataFrame:
    """Unpivot a row of measures into one row per measure, so that they all share one scan. Nulls are kept."""
    pairs = [
        f"{quote_literal(column)}, CAST(`{column}` AS {value_type})"
        for column in measures.columns
    ]
    return measures.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS ({name}, {value})"
    )
