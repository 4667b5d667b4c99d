"""Propose a third normal form schema from the functional dependencies in the data (Bernstein, TODS 1976).

Data can refute a dependency but never prove it. A dependency that holds on these rows may still be
spurious, so review the proposal manually before passing it to `decompose`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from grainwise.modelling.decomposition import Entity
from grainwise.modelling.dependencies import (
    FunctionalDependency,
    attribute_closure,
    discover_dependencies,
)
from grainwise.session import create_literal_df


def find_candidate_keys(
    columns: Sequence[str], dependencies: Sequence[FunctionalDependency]
) -> list[tuple[str, ...]]:
    """Return every minimal column set that determines all other columns (Lucchesi and Osborn, JCSS 1978)."""

    def minimize_superkey(superkey: set[str]) -> tuple[str, ...]:
        for name in reversed(columns):
            if attribute_closure(superkey - {name}, dependencies).issuperset(columns):
                superkey = superkey - {name}
        return tuple(name for name in columns if name in superkey)

    keys = [minimize_superkey(set(columns))]
    for key in keys:
        for rule in dependencies:
            new_superkey = set(key) - {rule.dependent} | set(rule.determinant)
            if not any(new_superkey.issuperset(existing_key) for existing_key in keys):
                keys.append(minimize_superkey(new_superkey))
    return keys


def synthesize_3nf(
    columns: Sequence[str], dependencies: Iterable[FunctionalDependency]
) -> list[Entity]:
    """Return the entities of a lossless 3NF decomposition that preserves all minimal `dependencies`.

    Parents are ordered before children, as `decompose` expects.
    """
    minimal_cover = list(dependencies)
    for rule in minimal_cover[::-1]:
        other_rules = [other for other in minimal_cover if other != rule]
        if rule.dependent in attribute_closure(rule.determinant, other_rules):
            minimal_cover = other_rules

    attributes_by_key = {rule.determinant: () for rule in minimal_cover}
    for rule in minimal_cover:
        attributes_by_key[rule.determinant] += (rule.dependent,)
    if not any(
        attribute_closure(key, minimal_cover).issuperset(columns)
        for key in attributes_by_key
    ):
        attributes_by_key[find_candidate_keys(columns, minimal_cover)[0]] = ()

    entities: list[Entity] = []
    for key, attributes in sorted(
        attributes_by_key.items(), key=lambda item: -len(item[0] + item[1])
    ):
        if not any(
            set(existing.columns).issuperset(key + attributes) for existing in entities
        ):
            entities.append(Entity("by_" + "_".join(key), key, attributes))
    return sorted(
        entities, key=lambda entity: len(attribute_closure(entity.key, minimal_cover))
    )


def propose_normal_form(
    flat_df: DataFrame, max_columns: int | None = None
) -> DataFrame:
    """Report the candidate keys, dependencies and proposed tables for an undocumented flat table.

    Each row has a `finding` ('key', 'dependency' or 'table'), its `key_columns`, the `other_columns`
    they determine, and the `distinct_keys` count if it was measured. Every minimal dependency is
    listed, but those flagged as `likely_accident` are not used to derive keys or tables. The search
    can take time exponential in the number of columns. If `max_columns` stops it early, an extra
    'search_incomplete' row is added.
    """
    discovery = discover_dependencies(flat_df, max_columns)
    distinct_counts = {
        rule.determinant: count for rule, count in discovery.value_counts.items()
    }
    findings = [
        ("key", key, [name for name in flat_df.columns if name not in key], False)
        for key in find_candidate_keys(flat_df.columns, discovery.trusted)
    ]
    findings += [
        (
            "dependency",
            rule.determinant,
            [rule.dependent],
            rule in discovery.likely_accidents,
        )
        for rule in discovery.value_counts
    ]
    findings += [
        ("table", entity.key, entity.attributes, False)
        for entity in synthesize_3nf(flat_df.columns, discovery.trusted)
    ]
    findings += [] if discovery.is_complete else [("search_incomplete", (), (), False)]
    return create_literal_df(
        flat_df.sparkSession,
        [
            (
                kind,
                ", ".join(key),
                ", ".join(other_columns),
                distinct_counts.get(key),
                is_spurious,
            )
            for kind, key, other_columns, is_spurious in findings
        ],
        "finding string, key_columns string, other_columns string, distinct_keys bigint, likely_accident boolean",
    )
