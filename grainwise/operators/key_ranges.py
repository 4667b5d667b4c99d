"""Summarize a batch's keys as a few literal ranges to prune the scan of a large table.

A join alone would scan and shuffle the whole table for every batch. Literal bounds are pushed down to the
Parquet reader, and using several ranges prevents one outlier key from widening the filter to the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, lit, pmod, shiftright

MAX_RANGES = 16

# Keys are first aggregated into this many buckets, assigned in runs of 2**20 consecutive keys.
_NUM_BUCKETS = 1024
_RUN_BITS = 20


@dataclass(frozen=True)
class KeyRanges:
    """Inclusive ranges that cover every key in a batch, and usually some keys outside it."""

    spans: tuple[tuple[int, int], ...]
    has_null: bool

    def overlap(self, low: int | None, high: int | None) -> bool:
        return low is not None and any(
            start <= high and low <= end for start, end in self.spans
        )

    def contain(self, column: str, nulls_match: bool = False) -> Column:
        """Return a predicate for the rows of another table whose `column` could match one of the keys."""
        predicates = [
            f"`{column}` >= {start} AND `{column}` <= {end}"
            for start, end in self.spans
        ]
        if nulls_match and self.has_null:
            predicates.append(f"`{column}` IS NULL")
        return expr(" OR ".join(predicates) or "false")


def compute_key_ranges(df: DataFrame, column: str) -> KeyRanges:
    """Cover the values of an integer column with at most MAX_RANGES ranges, split at the widest gaps."""
    bucket = pmod(shiftright(column, _RUN_BITS), lit(_NUM_BUCKETS))
    bucket_stats = (
        df.groupBy(bucket)
        .agg(F.min(column), F.max(column), bool_or(isnull(column)))
        .collect()
    )
    has_null = any(bucket_has_null for *_, bucket_has_null in bucket_stats)
    spans = sorted((low, high) for _, low, high, _ in bucket_stats if low is not None)
    if not spans:
        return KeyRanges((), has_null)

    gaps, max_high = [], spans[0][1]
    for low, high in spans:
        if low > max_high + 1:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = [spans[0][0], *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), max_high]
    return KeyRanges(tuple(zip(starts, ends, strict=True)), has_null)
