"""Profile many column sets of a flat table with minimal shuffling.

Each value of a column set is shuffled as a 96-bit hash. The probability of a collision among ten billion
values is about 10**-9.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    struct,
    when,
    xxhash64,
)

from grainwise.operators.sieve import split_by_bloom_filter
from grainwise.session import discard_materialized, materialize

SETS_PER_SCAN = 32

# Assumed maximum relative error of a cardinality estimate, equal to twelve standard errors.
ESTIMATE_ERROR = 0.05
_SKETCH_BITS = 16

# If a column averages fewer distinct dependent values per value than this, few rows can violate the dependency.
_FEW_IN_DOUBT = 1.2

ColumnSet = frozenset[str]


class DependencyCheck(NamedTuple):
    """A check that `determinant` determines all `dependents`. With no dependents, it only counts distinct values."""

    determinant: ColumnSet
    dependents: ColumnSet = frozenset()


class CheckResult(NamedTuple):
    value_count: int
    holds: bool


def _hash_columns(rows: DataFrame) -> DataFrame:
    """Compute a 64-bit and a 32-bit hash of each column, named by column index. The hashes are never null."""
    return rows.select(
        *(
            xxhash64(name).alias(f"long{index}")
            for index, name in enumerate(rows.columns)
        ),
        *(
            F.hash(name).alias(f"short{index}")
            for index, name in enumerate(rows.columns)
        ),
    )


def _hashes(rows: DataFrame, column_set: ColumnSet, kind: str = "long") -> list[Column]:
    return [
        col(f"{kind}{index}")
        for index, name in enumerate(rows.columns)
        if name in column_set
    ]


def try_claims(
    rows: DataFrame, claims: Iterable[DependencyCheck], one_in: int = 1
) -> dict[DependencyCheck, CheckResult]:
    """Evaluate each dependency check, optionally on a hash-based sample of its determinant's values.

    About one in `one_in` determinant values is sampled, and all rows of a sampled value are included.
    """
    results = dict.fromkeys(claims, CheckResult(0, True))
    for batch in batched(list(results), SETS_PER_SCAN):
        entries = []
        for index, (determinant, dependents) in enumerate(batch):
            determinant_hash = xxhash64(*_hashes(rows, determinant))
            entry = struct(
                lit(index).alias("claim"),
                determinant_hash.alias("value"),
                F.hash(*_hashes(rows, determinant, "short")).alias("more_bits"),
                (
                    xxhash64(*_hashes(rows, dependents))
                    if dependents
                    else lit(0).cast("bigint")
                ).alias("dependent"),
            )
            entries.append(when(determinant_hash % one_in == 0, entry))
        results_df = (
            _hash_columns(rows)
            .select(array(*entries).alias("entries"))
            .select(inline_outer("entries"))
            .filter(col("claim").isNotNull())
            .groupBy("claim", "value", "more_bits")
            .agg((F.min("dependent") == F.max("dependent")).alias("holds"))
            .groupBy("claim")
            .agg(count("*"), bool_and("holds"))
        )
        results |= {
            batch[index]: CheckResult(*result)
            for index, *result in results_df.collect()
        }
    return results


def value_counts(
    rows: DataFrame, column_sets: Iterable[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the distinct count of each column set."""
    return {
        check.determinant: result.value_count
        for check, result in try_claims(rows, map(DependencyCheck, column_sets)).items()
    }


class TableProfile:
    """A materialized table with cached cardinality estimates and subsets of potentially violating rows."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._estimates: dict[ColumnSet, int] = {}
        self._in_doubt: dict[tuple[str, str], DataFrame] = {}

    def estimates(self, column_sets: Collection[ColumnSet]) -> dict[ColumnSet, int]:
        """Approximate `value_counts` to within `ESTIMATE_ERROR` using HyperLogLog sketches, without shuffling rows."""
        for batch in batched(set(column_sets) - set(self._estimates), SETS_PER_SCAN):
            hashes_df = _hash_columns(self.rows).select(
                *(
                    xxhash64(*_hashes(self.rows, column_set)).alias(f"set{index}")
                    for index, column_set in enumerate(batch)
                )
            )
            estimates_df = hashes_df.agg(
                *(
                    hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS))
                    for name in hashes_df.columns
                )
            )
            self._estimates.update(zip(batch, estimates_df.first(), strict=True))
        return {column_set: self._estimates[column_set] for column_set in column_sets}

    def rows_in_doubt(
        self, claims: Iterable[DependencyCheck]
    ) -> dict[DataFrame, list[DependencyCheck]]:
        """Group single-dependent checks by a table subset containing all rows of every value that violates them.

        If one determinant column nearly determines the dependent, violations can only occur where that
        column's value maps to multiple dependent values. Checks without such a column are omitted.
        """
        candidates = [
            (check, name) for check in claims for name in sorted(check.determinant)
        ]
        cardinalities = self.estimates(
            {
                extra | {name}
                for check, name in candidates
                for extra in (frozenset(), check.dependents)
            }
        )
        filter_columns = {
            check: name
            for check, name in candidates
            if cardinalities[check.dependents | {name}]
            < _FEW_IN_DOUBT * cardinalities[frozenset([name])]
        }
        checks_by_subset: dict[DataFrame, list[DependencyCheck]] = {}
        for check, name in filter_columns.items():
            checks_by_subset.setdefault(
                self._with_ambiguous(name, *check.dependents), []
            ).append(check)
        return checks_by_subset

    def _with_ambiguous(self, name: str, dependent: str) -> DataFrame:
        if (name, dependent) not in self._in_doubt:
            has_multiple_values = F.min(xxhash64(dependent)) != F.max(
                xxhash64(dependent)
            )
            ambiguous_df = materialize(
                self.rows.groupBy(name)
                .agg(has_multiple_values.alias("_varies"))
                .filter("_varies")
            )
            self._in_doubt[name, dependent] = materialize(
                split_by_bloom_filter(self.rows, ambiguous_df, name)[0]
            )
            discard_materialized(ambiguous_df)
        return self._in_doubt[name, dependent]
