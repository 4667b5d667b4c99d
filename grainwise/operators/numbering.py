"""Row numbers and running totals that avoid moving a whole table or hot group to a single task.

Both range-partition the rows, compute within each partition, and add an offset from the preceding ones.
Range bounds are sampled, so the partitions are materialized first to keep them stable across retries.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, spark_partition_id, struct

from grainwise.operators.joins import equi_join
from grainwise.operators.skew import hot_keys, key_hash
from grainwise.session import materialize, new_scratch_path, create_literal_df


def _natural_sort_key(name: str) -> list[str | int]:
    return [
        int(token) if token.isdigit() else token for token in re.split(r"(\d+)", name)
    ]


def with_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Add a global row number in sort order, counting from `start` without gaps or ties.

    The sorted rows are written to `folder`, which must not exist yet (default: scratch space), as
    Parquet files that preserve the sort order when read in file name order.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark)
    # Break ties by input partition ID so that a long run of equal rows can be split across ranges.
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    with_partition_id.orderBy(*order, "_origin").drop("_origin").write.parquet(folder)

    indexed_df = (
        spark.read.schema(df.schema)
        .parquet(folder)
        .selectExpr("*", "_metadata.file_name AS _file", "_metadata.row_index AS _row")
    )
    # Collects only one row per file written above.
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    file_names = sorted(row_counts, key=_natural_sort_key)
    first_row_numbers = accumulate(
        (row_counts[file] for file in file_names), initial=start
    )
    offsets = create_literal_df(
        spark,
        zip(file_names, first_row_numbers, strict=False),
        "_file string, _first bigint",
    )
    row_number = col("_first") + col("_row")
    return indexed_df.join(broadcast(offsets), "_file").select(
        *df.columns, row_number.alias(name)
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    by: Sequence[str],
    order: Sequence[str | Column],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry of `totals`.

    `order` must be unique within a group. Regular groups use a single window; hot groups are
    range-partitioned. See `joins.lookup` for `probe`.
    """
    hot_key_hashes = hot_keys(df if probe is None else probe, by)
    if not hot_key_hashes:
        return _running_totals_by_window(df, totals, by, order)
    is_hot = key_hash(by).isin(list(hot_key_hashes))
    non_hot_totals = _running_totals_by_window(df.filter(~is_hot), totals, by, order)
    return non_hot_totals.unionByName(
        _running_totals_by_range(df.filter(is_hot), totals, by, order)
    )


def _running_totals_by_window(
    df: DataFrame, totals: Mapping[str, Column], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def _running_totals_by_range(
    df: DataFrame, totals: Mapping[str, Column], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    # Small enough to broadcast: at most one row per range plus one per hot key.
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(*range_keys, preceding_totals.alias("_before"))
    )
    local_totals = _running_totals_by_window(partitioned_df, totals, range_keys, order)

    def add_offset(name: str) -> Column:
        local_total = col(name)
        offset = col("_before")[name]
        return (
            coalesce(local_total + offset, local_total, offset)
            .cast(local_totals.schema[name].dataType)
            .alias(name)
        )

    joined = equi_join(
        local_totals, broadcast(offsets), range_keys, "inner", nulls_match=True
    )
    return joined.select(*df.columns, *map(add_offset, totals))
