"""Validate the rows of a table, and write the valid and rejected rows in a single pass.

A rejected row is tagged with the first reason that applies:

    key_conflict      different rows share its key; all are rejected, as there is no way to tell which is correct
    duplicate_key     its key already exists in the table (appends only)
    malformed_record  the raw record could not be parsed into columns
    unfit_value       a value does not fit its declared type
    missing_value     a required column is null
    orphan            a foreign key matches no delivered parent row
    parent_rejected   a parent row is rejected; `reject_distance` is the number of hops to the nearest violation

Exact duplicates are deduplicated, not rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import IntegerType, StringType

from grainwise.functions.text import quote_identifiers
from grainwise.model import Table
from grainwise.operators.constraints import rows_differ
from grainwise.operators.hierarchy import propagate_distance
from grainwise.operators.joins import lookup
from grainwise.operators.skew import HotKeyDetector
from grainwise.operators.spread import estimate_partition_count, aggregate_by_key
from grainwise.session import materialize
from grainwise.sources.conform import COLUMN, REASON, RECORD, conform_to_schema
from grainwise.sources.store import Part, Store, StoredTable

REJECT_DISTANCE_COLUMN = "reject_distance"

# Output is partitioned by validation status, with one directory per status.
LOAD_PARTITION_COLUMN = "load_lot"
KEPT = "kept"
REJECTED = "rejected"
CONTESTED = "contested"

IS_VALID = f"{REASON} IS NULL"


class RuleViolation(NamedTuple):
    """The SQL condition that detects a rule violation, and the reject reason and column to record."""

    condition: str
    reason: str
    column: str


def build_not_null_rules(columns: Sequence[str]) -> list[RuleViolation]:
    return [
        RuleViolation(f"`{name}` IS NULL", "missing_value", name) for name in columns
    ]


def get_quarantine_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def build_empty_quarantine(table: Table) -> StoredTable:
    """Return an empty quarantine table: the table's columns followed by the rejection metadata columns."""
    schema = table.schema
    for name in (REASON, COLUMN, RECORD):
        schema.add(name, StringType())
    return StoredTable(
        schema.add(REJECT_DISTANCE_COLUMN, IntegerType()),
        f"One refused row of {table.name}.",
    )


def as_parents(rows: DataFrame, key: str) -> DataFrame:
    """Build the parent keys for `check_rules`, treating every row as valid."""
    return (
        rows.select(key)
        .distinct()
        .selectExpr(f"`{key}` AS key", f"CAST(NULL AS INT) AS {REJECT_DISTANCE_COLUMN}")
    )


def refuse(
    rows: DataFrame, violations: Sequence[RuleViolation], overrule: bool = False
) -> DataFrame:
    """Tag each row with the first matching violation. An existing reject reason is kept unless `overrule` is set."""
    if not violations:
        return rows

    def build_case_expr(name: str, values: list[str]) -> str:
        cases = " ".join(
            f"WHEN {violation.condition} THEN '{value}'"
            for violation, value in zip(violations, values, strict=True)
        )
        return (
            f"CASE {cases} ELSE {name} END"
            if overrule
            else f"IF({IS_VALID}, CASE {cases} END, {name})"
        )

    reasons = [violation.reason for violation in violations]
    columns = [violation.column for violation in violations]
    return rows.withColumns(
        {
            REASON: expr(build_case_expr(REASON, reasons)),
            COLUMN: expr(build_case_expr(COLUMN, columns)),
        }
    )


def write_valid_and_rejected(
    store: Store, table: Table, rows: DataFrame, key: str
) -> tuple[Part, Part]:
    """Write tagged rows in a single pass, sorted by `key`, and return the valid part and the rejected part."""
    rows = rows.withColumn(
        LOAD_PARTITION_COLUMN, expr(f"IF({IS_VALID}, '{KEPT}', '{REJECTED}')")
    )
    parts = store.write_split(
        table.name, rows, key, LOAD_PARTITION_COLUMN, (KEPT, REJECTED)
    )
    return parts[KEPT], parts[REJECTED]


def check_rules(
    rows: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    probe: DataFrame,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Check required columns and foreign keys on rows that `conform` has typed.

    Args:
        parents: for each parent table, one row for each `key` with its `reject_distance`, which is
            null if that parent is kept.
        probe: the rows before any shuffle, from which hot foreign keys are sampled and the joins are sized.
        required: the columns that must not be null, if not the table's required ones.
    """
    # Each column is null if the parent is missing, 0 if it is valid, and otherwise the inherited reject distance.
    distance_columns = {
        field.name: f"_via_{field.name}" for field in table.foreign_keys
    }
    num_partitions = estimate_partition_count(probe)
    hot_key_detector = HotKeyDetector(
        probe, *distance_columns, partitions=num_partitions
    )
    for field in table.foreign_keys:
        inherited_distance = f"coalesce({REJECT_DISTANCE_COLUMN} + 1, 0) AS {distance_columns[field.name]}"
        parent_df = parents[field.parent].selectExpr(
            f"key AS `{field.name}`", inherited_distance
        )
        rows = lookup(
            rows,
            parent_df,
            field.name,
            "left",
            probe=hot_key_detector,
            partitions=num_partitions,
        )

    violations = build_not_null_rules(table.required if required is None else required)
    violations += [
        RuleViolation(f"`{name}` IS NOT NULL AND {column} IS NULL", "orphan", name)
        for name, column in distance_columns.items()
    ]
    violations += [
        RuleViolation(f"{column} > 0", "parent_rejected", name)
        for name, column in distance_columns.items()
    ]
    min_distance = reduce(
        lambda acc, column: f"least({acc}, nullif({column}, 0))",
        distance_columns.values(),
        "NULL",
    )
    distance_expr = f"CASE WHEN {REASON} = 'parent_rejected' THEN {min_distance} WHEN NOT {IS_VALID} THEN 0 END"
    return (
        refuse(rows, violations)
        .withColumn(REJECT_DISTANCE_COLUMN, expr(distance_expr))
        .drop(*distance_columns.values())
    )


def screen(
    raw: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate an extract and return one typed row per key, with a null `reject_reason` if the row is valid.

    See `check_rules` for `parents`; for a self-referencing table, the extract's own rows are added to them.
    `stored` holds the table's existing rows, whose keys cannot be reused.
    """
    typed_df = conform_to_schema(raw, table)
    key = table.key
    df = _deduplicate_by_key(typed_df, key)
    key_violations = [
        RuleViolation(f"_contested AND `{key}` IS NOT NULL", "key_conflict", key)
    ]
    if stored is not None:
        df = df.join(
            stored.selectExpr(f"`{key}`", "true AS _stored").distinct(), key, "left"
        )
        key_violations.append(RuleViolation("_stored", "duplicate_key", key))
    df = refuse(df, key_violations, overrule=True)

    self_reference = next(
        (field for field in table.foreign_keys if field.parent == table.name), None
    )
    if self_reference is None:
        return check_rules(df, table, parents, typed_df)
    parent_keys_df = typed_df.select(key)
    if table.name in parents:
        parent_keys_df = parent_keys_df.union(parents[table.name].select("key"))
    df = materialize(
        check_rules(
            df,
            table,
            {**parents, table.name: as_parents(parent_keys_df, key)},
            typed_df,
        )
    )
    # An existing key remains a valid parent, even though an incoming row that duplicates it is rejected.
    return _cascade_rejects_to_descendants(
        df,
        df if stored is None else df.filter("_stored IS NULL"),
        key,
        self_reference.name,
    )


def _deduplicate_by_key(typed_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and flag key conflicts in a single shuffle that carries each key's row only once."""
    value_columns = [name for name in typed_df.columns if name != key]
    aggregated_df = aggregate_by_key(
        typed_df,
        [key],
        expr(f"min(struct({quote_identifiers(value_columns)})) AS _row"),
        expr("count(*) AS _copies"),
        rows_differ(value_columns).alias("_contested"),
    )
    return aggregated_df.selectExpr(f"`{key}`", "_row.*", "_copies", "_contested")


def _cascade_rejects_to_descendants(
    rows: DataFrame, new_rows: DataFrame, key: str, parent_key: str
) -> DataFrame:
    """Reject the descendants of rejected rows in a self-referencing table."""
    distances_df = propagate_distance(
        new_rows, key, parent_key, REJECT_DISTANCE_COLUMN
    ).toDF(key, "_inherited")
    tagged_df = refuse(
        rows.join(distances_df, key, "left"),
        [RuleViolation("_inherited IS NOT NULL", "parent_rejected", parent_key)],
    )
    return tagged_df.withColumn(
        REJECT_DISTANCE_COLUMN, coalesce("_inherited", REJECT_DISTANCE_COLUMN)
    ).drop("_inherited")


@dataclass(frozen=True)
class ValidationResult:
    """The unpublished result of validating one table.

    Attributes:
        parts: the written parts by validation status. Together they hold one row per key.
        totals: the caller's aggregates over the valid rows, collected during the write, as strings.
    """

    parts: Mapping[str, Part]
    offered_rows: int
    totals: Mapping[str, str | None]

    @property
    def kept(self) -> Part:
        return self.parts[KEPT]

    def as_parents(self, store: Store, table: Table) -> DataFrame:
        """Return every key with its reject distance, as `check_rules` needs to validate child tables."""
        df = store.read(build_empty_quarantine(table).schema, self.parts.values())
        return df.select(col(table.key).alias("key"), REJECT_DISTANCE_COLUMN)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> ValidationResult:
        """Deserialize a result from the output of `dataclasses.asdict`."""
        parts = {status: Part(**part) for status, part in data["parts"].items()}
        return cls(parts, data["offered_rows"], data["totals"])


def validate_and_write(
    store: Store,
    raw: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
    totals: Mapping[str, str] | None = None,
) -> ValidationResult:
    """Validate an extract and write the result to `store` without publishing it.

    `totals` are SQL aggregates computed on the validated rows before they are written.
    Files are sorted by the first foreign key, so that a lookup for one parent skips most Parquet pages.
    """
    observation = Observation()
    metric_exprs = [
        expr(f"CAST({total} AS STRING) AS `{name}`")
        for name, total in (totals or {}).items()
    ]
    status_expr = f"CASE WHEN {IS_VALID} THEN '{KEPT}' WHEN _contested THEN '{CONTESTED}' ELSE '{REJECTED}' END"
    checked_df = (
        screen(raw, table, parents, stored)
        .observe(observation, expr("sum(_copies) AS _copies"), *metric_exprs)
        .withColumn(LOAD_PARTITION_COLUMN, expr(status_expr))
        .to(
            build_empty_quarantine(table).schema.add(
                LOAD_PARTITION_COLUMN, StringType()
            )
        )
    )
    sort_columns = [field.name for field in table.foreign_keys[:1]]
    parts = store.write_split(
        table.name,
        checked_df,
        table.key,
        LOAD_PARTITION_COLUMN,
        (KEPT, REJECTED, CONTESTED),
        sort_columns,
    )
    metrics = dict(observation.get)
    return ValidationResult(parts, metrics.pop("_copies") or 0, metrics)


def build_quarantine_parts(
    store: Store,
    table: Table,
    validation: ValidationResult,
    extract: Callable[[], DataFrame],
) -> list[Part]:
    """Return the parts that make up the quarantine of a validated table.

    Deduplication collapses the rows of each conflicting key into one, and does the same for rows with a null
    key. The extract is re-read only if there are such conflicts, to write out every distinct version.
    """
    if not validation.parts[CONTESTED].rows:
        return [validation.parts[REJECTED]]
    key = table.key
    conflicting_keys_df = store.read(
        table.schema, [validation.parts[CONTESTED]]
    ).select(key)
    conflicts_df = lookup(
        conform_to_schema(extract(), table),
        conflicting_keys_df,
        key,
        "left_semi",
        nulls_match=True,
    ).distinct()
    conflicts_df = refuse(
        conflicts_df,
        [RuleViolation(f"`{key}` IS NOT NULL", "key_conflict", key)],
        overrule=True,
    )
    conflicts_df = refuse(conflicts_df, build_not_null_rules([key])).withColumn(
        REJECT_DISTANCE_COLUMN, lit(0)
    )
    return [
        validation.parts[REJECTED],
        store.write(get_quarantine_name(table), conflicts_df),
    ]
