"""Incrementally upsert into a stored table with one row per key. Cost scales with the batch, not the table.

The table is range-partitioned: its parts hold disjoint key ranges. A batch rewrites only the ranges it
affects, and any range that would grow too large is split during the rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import DateType

from grainwise.session import discard_materialized, materialize
from grainwise.sources.store import Part, Release, StoredTable

RANGE_ROWS = 4_000_000


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate that can be updated from new rows alone.

    Attributes:
        key: an integer or date column.
        summarise: aggregates new rows into one row per `key`.
        merge: aggregate expressions that combine those partial aggregates. They must be commutative and
            associative, so that the table is independent of arrival order and batch boundaries.
    """

    name: str
    grain: str
    key: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Sequence[Column]


def _range_index(key: str, boundaries: Sequence[int]) -> Column:
    """Return a key's range index by binary search over the sorted `boundaries`. Null keys map to the first range."""
    steps = ", ".join(
        str(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    boundary = f"get(CAST(array({', '.join(map(str, boundaries))}) AS ARRAY<BIGINT>), reached + step - 1)"
    return expr(
        f"aggregate(array({steps}), 0, (reached, step) -> IF({boundary} <= {key}, reached + step, reached))"
    )


def _compute_range_boundaries(rows: DataFrame, key: str) -> list[int]:
    """Return boundary keys that split the rows into ranges of about half of `RANGE_ROWS` each."""
    num_ranges = 1 + 2 * rows.count() // RANGE_ROWS
    if not (quantiles := [i / num_ranges for i in range(1, num_ranges)]):
        return []
    return (
        rows.select(percentile_approx(expr(key), quantiles, 100 * num_ranges)).first()[
            0
        ]
        or []
    )


def upsert(
    release: Release, summary: IncrementalAggregate, new_rows: DataFrame, row_count: int
) -> StoredTable:
    """Merge the `row_count` new rows into the summary table and return it, written but not yet published."""
    store = release.store
    updates_df = summary.summarise(new_rows)
    table = release.tables.get(
        summary.name, StoredTable(updates_df.schema, summary.grain)
    )
    if not row_count:
        return table
    key = (
        f"unix_date(`{summary.key}`)"
        if updates_df.schema[summary.key].dataType == DateType()
        else f"`{summary.key}`"
    )
    boundaries = [part.low for part in table.parts[1:]]

    # Upper bound on the row count of each affected range after the merge.
    max_sizes = {0: table.rows + row_count}
    if boundaries:
        updates_df = materialize(updates_df)
        update_counts = (
            updates_df.groupBy(_range_index(key, boundaries).alias("number"))
            .count()
            .collect()
        )
        max_sizes = {
            index: table.parts[index].rows + count for index, count in update_counts
        }
    unchanged_parts = [
        part for index, part in enumerate(table.parts) if index not in max_sizes
    ]
    merged_df = updates_df
    if affected_parts := [
        part for index, part in enumerate(table.parts) if index in max_sizes
    ]:
        merged_df = (
            store.read(table.schema, affected_parts)
            .unionByName(updates_df)
            .groupBy(summary.key)
            .agg(*summary.merge)
        )

    if oversized := [index for index, size in max_sizes.items() if size > RANGE_ROWS]:
        boundaries = sorted(
            {
                *boundaries,
                *_compute_range_boundaries(
                    merged_df.filter(_range_index(key, boundaries).isin(oversized)), key
                ),
            }
        )
    if boundaries:
        new_parts = store.write_ranges(
            summary.name, merged_df, key, _range_index(key, boundaries)
        )
    else:
        new_parts = [store.write(summary.name, merged_df, key)]
    discard_materialized(updates_df)
    return replace(table, parts=()).adding(
        sorted([*unchanged_parts, *new_parts], key=_lowest_key)
    )


def _lowest_key(part: Part) -> float:
    return float("-inf") if part.low is None else part.low
