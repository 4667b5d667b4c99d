"""Functional dependency discovery. Null is treated as a single value, and strings are compared exactly."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping_id, xxhash64, zeroifnull

from grainwise.modelling.column_sets import (
    ESTIMATE_ERROR,
    SETS_PER_SCAN,
    DependencyCheck,
    TableProfile,
    try_claims,
    value_counts,
)
from grainwise.session import materialize, create_literal_df

# Candidates are screened on a sample of about _SCREENING_ROWS rows, then on up to one in _SCREENING_ONE_IN
# determinant values. A violation in a sample is a violation in the full table; the few remaining candidates
# are verified against every row that could violate them.
_SCREENING_ROWS = 10_000
_SCREENING_ONE_IN = 100

# A column set nearly determines a column if it averages fewer distinct dependent values per value than this.
_NEAR_UNIQUE_RATIO = 1.5
# If fewer violations than this are expected by chance, finding none is not evidence of a dependency.
_FEW_COLLISIONS_THRESHOLD = 10


@dataclass(frozen=True)
class FunctionalDependency:
    """A constraint that rows with equal `determinant` values also have equal `dependent` values."""

    determinant: tuple[str, ...]
    dependent: str


def attribute_closure(
    columns: Iterable[str], dependencies: Iterable[FunctionalDependency]
) -> set[str]:
    """Return `columns` plus every column they determine, directly or transitively."""
    closure, rules = set(columns), list(dependencies)
    while (
        new_columns := {
            rule.dependent for rule in rules if closure.issuperset(rule.determinant)
        }
        - closure
    ):
        closure |= new_columns
    return closure


def measure_dependencies(
    rows: DataFrame, candidates: Sequence[FunctionalDependency]
) -> DataFrame:
    """Test all candidate dependencies in one scan and one shuffle.

    Returns `determinant` (an array), `dependent`, `value_count` (distinct determinant values)
    and `broken_count` (determinant values that map to multiple dependent values).

    Determinants are grouped by value. Dependents are aggregated as 64-bit hashes to keep each group's
    state a fixed size; a violating value is missed with probability 2**-64.
    """
    determinants = list(
        dict.fromkeys(candidate.determinant for candidate in candidates)
    )
    grouping_columns = [
        name
        for name in rows.columns
        if any(name in determinant for determinant in determinants)
    ]
    hash_columns = {
        name: f"_hash_{name}"
        for name in dict.fromkeys(candidate.dependent for candidate in candidates)
    }
    violation_flags = [
        (F.min(hash_column) != F.max(hash_column)).alias(hash_column)
        for hash_column in hash_columns.values()
    ]
    metrics_df = (
        rows.withColumns(
            {hash_column: xxhash64(name) for name, hash_column in hash_columns.items()}
        )
        .groupingSets(
            [list(determinant) for determinant in determinants], *grouping_columns
        )
        .agg(grouping_id().alias("_set"), *violation_flags)
        .groupBy("_set")
        .agg(
            F.count("*").alias("_values"),
            *(
                count_if(hash_column).alias(name)
                for name, hash_column in hash_columns.items()
            ),
        )
        .unpivot(["_set", "_values"], list(hash_columns), "dependent", "broken_count")
    )
    candidates_df = create_literal_df(
        rows.sparkSession,
        [
            (
                _grouping_id(grouping_columns, rule.determinant),
                list(rule.determinant),
                rule.dependent,
            )
            for rule in candidates
        ],
        "_set bigint, determinant array<string>, dependent string",
    )
    return candidates_df.join(metrics_df, ["_set", "dependent"], "left").select(
        "determinant",
        "dependent",
        zeroifnull("_values").alias("value_count"),
        zeroifnull("broken_count").alias("broken_count"),
    )


def measure_pairwise_dependencies(rows: DataFrame) -> DataFrame:
    """For each ordered column pair, report whether the first determines the second, with violation counts."""
    candidates = [
        FunctionalDependency((first,), second)
        for first, second in permutations(rows.columns, 2)
    ]
    return measure_dependencies(rows, candidates).withColumns(
        {"determinant": col("determinant")[0], "holds": col("broken_count") == 0}
    )


@dataclass(frozen=True)
class DiscoveryResult:
    """The minimal functional dependencies of a table.

    Attributes:
        value_counts: each valid dependency, mapped to the distinct count of its determinant.
        likely_accidents: the dependencies that are likely spurious. See `_find_spurious_dependencies`.
        is_complete: False if `max_columns` stopped the search with candidates still untested.
    """

    value_counts: dict[FunctionalDependency, int]
    likely_accidents: set[FunctionalDependency]
    is_complete: bool

    @property
    def trusted(self) -> list[FunctionalDependency]:
        return [rule for rule in self.value_counts if rule not in self.likely_accidents]


def discover_dependencies(
    rows: DataFrame, max_columns: int | None = None
) -> DiscoveryResult:
    """Search determinants level by level until no candidates remain, or up to `max_columns` columns if given.

    Only implied candidates are pruned: determinants with a column that the other columns determine, and
    dependents that follow from a subset of the determinant. `rows` is scanned several times per level, so
    it should be materialized.
    """
    discovered: dict[FunctionalDependency, int] = {}
    spurious: set[FunctionalDependency] = set()
    columns, determinants = rows.columns, [(name,) for name in rows.columns]
    profile = TableProfile(rows)
    row_count = rows.count()
    sample_df = (
        materialize(rows.sample(fraction=_SCREENING_ROWS / row_count, seed=0))
        if row_count > _SCREENING_ROWS
        else rows
    )
    while determinants:
        trusted = [rule for rule in discovered if rule not in spurious]
        candidates = [
            FunctionalDependency(determinant, dependent)
            for determinant in determinants
            for dependent in _candidate_dependents(
                determinant, columns, trusted, spurious
            )
        ]
        if (
            candidates
            and max_columns is not None
            and len(determinants[0]) > max_columns
        ):
            return DiscoveryResult(discovered, spurious, is_complete=False)
        valid_rules = _find_valid_dependencies(sample_df, candidates)
        if sample_df is not rows:
            valid_rules = _verify_candidates(
                profile,
                _prune_by_sample(rows, row_count, list(valid_rules)),
                discovered,
            )
        discovered |= valid_rules
        spurious |= _find_spurious_dependencies(profile, valid_rules, discovered)
        next_level = (
            (*names, name)
            for names in determinants
            for name in columns[columns.index(names[-1]) + 1 :]
        )
        determinants = [
            names for names in next_level if _are_independent(names, discovered)
        ]
    return DiscoveryResult(discovered, spurious, is_complete=True)


def _are_independent(
    names: Collection[str], dependencies: Collection[FunctionalDependency]
) -> bool:
    return not any(
        name in attribute_closure(set(names) - {name}, dependencies) for name in names
    )


def _candidate_dependents(
    determinant: tuple[str, ...],
    columns: Sequence[str],
    trusted: Sequence[FunctionalDependency],
    spurious: Iterable[FunctionalDependency],
) -> list[str]:
    implied_columns = attribute_closure(determinant, trusted)
    implied_columns |= {
        rule.dependent for rule in spurious if set(rule.determinant) < set(determinant)
    }
    return [name for name in columns if name not in implied_columns]


def _to_dependency_check(rule: FunctionalDependency) -> DependencyCheck:
    return DependencyCheck(frozenset(rule.determinant), frozenset([rule.dependent]))


def _prune_by_sample(
    rows: DataFrame, row_count: int, candidates: list[FunctionalDependency]
) -> list[FunctionalDependency]:
    """Drop candidates that are violated in a sample of their determinant values.

    Sampling by value is needed because individually sampled rows rarely share a nearly unique value.
    """
    for one_in in sorted(
        {max(row_count // _SCREENING_ROWS, _SCREENING_ONE_IN), _SCREENING_ONE_IN},
        reverse=True,
    ):
        results = try_claims(rows, map(_to_dependency_check, candidates), one_in)
        candidates = [
            rule for rule in candidates if results[_to_dependency_check(rule)].holds
        ]
    return candidates


def _verify_candidates(
    profile: TableProfile,
    candidates: Sequence[FunctionalDependency],
    discovered: Mapping[FunctionalDependency, int],
) -> dict[FunctionalDependency, int]:
    """Return the candidates that hold on the full table, each mapped to its determinant's distinct count."""
    unverified, verified = {
        _to_dependency_check(rule): rule for rule in candidates
    }, list(discovered)
    for subset_df, subset_checks in profile.rows_in_doubt(
        check for check in unverified if len(check.determinant) > 1
    ).items():
        # Test the other candidates too, since their rare violations tend to occur in the same rows.
        passed = {
            check: unverified[check]
            for check, result in try_claims(subset_df, unverified).items()
            if result.holds
        }
        verified += [rule for check, rule in passed.items() if check in subset_checks]
        unverified = {
            check: rule for check, rule in passed.items() if check not in subset_checks
        }

    # Nearly all remaining candidates hold, so test each determinant's dependents together,
    # and retest them individually only if the combined check fails.
    rules_by_determinant: dict[frozenset[str], list[FunctionalDependency]] = {}
    for check, rule in unverified.items():
        if rule.dependent not in attribute_closure(rule.determinant, verified):
            rules_by_determinant.setdefault(check.determinant, []).append(rule)
    combined_checks = [
        DependencyCheck(names, frozenset(rule.dependent for rule in rules))
        for names, rules in rules_by_determinant.items()
    ]
    distinct_counts, individual_checks = {
        frozenset(rule.determinant): count for rule, count in discovered.items()
    }, []
    for (names, dependents), result in try_claims(
        profile.rows, combined_checks
    ).items():
        distinct_counts[names] = result.value_count
        if result.holds:
            verified += rules_by_determinant[names]
        elif len(dependents) > 1:
            individual_checks += map(_to_dependency_check, rules_by_determinant[names])
    verified += [
        unverified[check]
        for check, result in try_claims(profile.rows, individual_checks).items()
        if result.holds
    ]

    # Column sets with the same closure have the same distinct count.
    closures = {
        rule: frozenset(attribute_closure(rule.determinant, verified))
        for rule in candidates
    }
    valid_rules = [rule for rule in candidates if rule.dependent in closures[rule]]
    distinct_counts = {
        frozenset(attribute_closure(names, verified)): count
        for names, count in distinct_counts.items()
    }
    distinct_counts |= value_counts(
        profile.rows,
        [
            closures[rule]
            for rule in valid_rules
            if closures[rule] not in distinct_counts
        ],
    )
    return {rule: distinct_counts[closures[rule]] for rule in valid_rules}


def _find_spurious_dependencies(
    profile: TableProfile,
    valid_rules: Mapping[FunctionalDependency, int],
    discovered: Collection[FunctionalDependency],
) -> set[FunctionalDependency]:
    """Return dependencies in which one determinant column is only a tiebreaker for the other columns.

    For example, a product name is nearly unique, so name and billed price may happen to identify the
    product. This is likely spurious if the name alone nearly does, and if a price unrelated to the product
    would also have distinguished nearly all products with the same name.

    Cardinality estimates are used only when the result is the same across their whole error range.
    The remaining cases use exact counts.
    """
    splits = [
        (rule, frozenset(rule.determinant) - {name}, frozenset([name]))
        for rule in valid_rules
        for name in rule.determinant
        if len(rule.determinant) > 1
    ]

    def get_required_column_sets() -> set[frozenset[str]]:
        return {
            names
            for rule, base, tiebreaker in splits
            for names in (base, base | {rule.dependent}, tiebreaker)
        }

    def is_spurious(
        rule: FunctionalDependency,
        base_count: float,
        count_with_dependent: float,
        tiebreaker_count: float,
    ) -> bool:
        dependents_per_value = count_with_dependent / base_count
        distinguished_pairs = (
            valid_rules[rule] ** 2 / (2 * base_count) * (1 - 1 / dependents_per_value)
        )
        return (
            dependents_per_value < _NEAR_UNIQUE_RATIO
            and distinguished_pairs / tiebreaker_count < _FEW_COLLISIONS_THRESHOLD
        )

    estimates = profile.estimates(get_required_column_sets())
    lower_bounds, upper_bounds = (
        {
            names: estimate * (1 + sign * ESTIMATE_ERROR)
            for names, estimate in estimates.items()
        }
        for sign in (-1, 1)
    )
    splits = [
        (rule, base, tiebreaker)
        for rule, base, tiebreaker in splits
        if is_spurious(
            rule,
            upper_bounds[base],
            lower_bounds[base | {rule.dependent}],
            upper_bounds[tiebreaker],
        )
    ]
    extra_counts = _count_extra_values(
        profile,
        [
            DependencyCheck(base, frozenset([rule.dependent]))
            for rule, base, _ in splits
        ],
    )
    # A dependent adds no more distinct values than any column that, together with the base columns, determines it.
    spurious = {
        rule
        for rule, base, tiebreaker in splits
        for (names, added_columns), max_extra in extra_counts.items()
        if names == base
        and rule.dependent in attribute_closure(base | added_columns, discovered)
        if is_spurious(
            rule,
            lower_bounds[base],
            lower_bounds[base] + max_extra,
            lower_bounds[tiebreaker],
        )
    }
    splits = [split for split in splits if split[0] not in spurious]
    exact_counts = value_counts(profile.rows, get_required_column_sets())
    return spurious | {
        rule
        for rule, base, tiebreaker in splits
        if is_spurious(
            rule,
            exact_counts[base],
            exact_counts[base | {rule.dependent}],
            exact_counts[tiebreaker],
        )
    }


def _count_extra_values(
    profile: TableProfile, checks: Iterable[DependencyCheck]
) -> dict[DependencyCheck, int]:
    """Return the increase in each determinant's distinct count when its dependent is added.

    Checks that cannot be evaluated on a subset of the table are omitted.
    """
    extra_counts = {}
    for subset_df, subset_checks in profile.rows_in_doubt(checks).items():
        counts = value_counts(
            subset_df,
            [
                names
                for determinant, dependents in subset_checks
                for names in (determinant, determinant | dependents)
            ],
        )
        extra_counts |= {
            check: counts[check.determinant | check.dependents]
            - counts[check.determinant]
            for check in subset_checks
        }
    return extra_counts


def _find_valid_dependencies(
    rows: DataFrame, candidates: Sequence[FunctionalDependency]
) -> dict[FunctionalDependency, int]:
    counts = {}
    for determinants in batched(
        dict.fromkeys(candidate.determinant for candidate in candidates), SETS_PER_SCAN
    ):
        metrics_df = measure_dependencies(
            rows, [rule for rule in candidates if rule.determinant in determinants]
        )
        valid_rows = metrics_df.filter(col("broken_count") == 0).collect()
        counts |= {
            FunctionalDependency(tuple(row.determinant), row.dependent): row.value_count
            for row in valid_rows
        }
    return {
        candidate: counts[candidate] for candidate in candidates if candidate in counts
    }


def _grouping_id(grouping_columns: Sequence[str], grouping_set: Collection[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(grouping_columns))
        if name not in grouping_set
    )
