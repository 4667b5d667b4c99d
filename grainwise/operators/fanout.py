"""Measure join cardinality and fan-out without running the join.

Each side is aggregated to a count per key, and the join's row count is the sum of the products. A key
with a billion children reduces to a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
)

# 2**14 HyperLogLog registers give a standard error of 0.8% and use 8 KiB per column per task.
_SKETCH_BITS = 14

# A frequent-items sketch of this size has a count error below 0.2% of the rows.
_TRACKED_KEYS = 1500
_MIN_KEY_FRACTION = 0.005
# Sketches are merged in two stages so that no task has to read one from every input partition.
_MERGE_GROUPS = 256


def join_profile_sql(
    parent_table: str, key: str, child_table: str, foreign_key: str
) -> str:
    """Build SQL for the single-row join profile of two named tables; see `join_profile`."""
    return f"""
        SELECT coalesce(sum(parents), 0) AS parent_rows,
               coalesce(sum(children), 0) AS child_rows,
               coalesce(sum(parents * children) FILTER (WHERE matched), 0) AS joined_rows,
               count_if(matched) AS distinct_parents,
               coalesce(sum(children) FILTER (WHERE NOT matched), 0) AS unmatched_children,
               count_if(id IS NOT NULL AND children = 0) AS childless_parents,
               coalesce(max(children) FILTER (WHERE matched), 0) AS max_children
        FROM (
            SELECT id, sum(parent) AS parents, sum(1 - parent) AS children,
                   id IS NOT NULL AND sum(parent) > 0 AND sum(1 - parent) > 0 AS matched
            FROM (
                SELECT `{key}` AS id, 1 AS parent FROM {parent_table}
                UNION ALL
                SELECT `{foreign_key}`, 0 FROM {child_table}
            )
            GROUP BY id
        )"""


def join_profile(
    parents: DataFrame, key: str, children: DataFrame, foreign_key: str
) -> DataFrame:
    """Return one row of exact statistics for the inner join of two tables. Duplicates count; nulls never match.

    The columns are parent_rows, child_rows, joined_rows, distinct_parents (distinct matched keys),
    unmatched_children, childless_parents and max_children (the most children of any matched key).
    """
    statement = join_profile_sql("{parents}", key, "{children}", foreign_key)
    return parents.sparkSession.sql(statement, parents=parents, children=children)


def approximate_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null keys without shuffling them."""
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))


def find_frequent_keys(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values that make up at least roughly `share` of the non-null rows, using one scan and bounded memory.

    Returns key_value, row_estimate (accurate to within 0.2% of all rows) and the exact non_null_rows.
    """
    if not _MIN_KEY_FRACTION <= share <= 1:
        raise ValueError(f"share must be between {_MIN_KEY_FRACTION} and 1")
    sketches = (
        df.filter(col(column).isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {_TRACKED_KEYS}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS}) AS sketch"),
        F.sum("rows").alias("non_null_rows"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {int(2 / share)})) AS (key_value, row_estimate)"
    return merged.selectExpr(top_k_sql, "non_null_rows").filter(
        col("row_estimate") >= share * col("non_null_rows")
    )
