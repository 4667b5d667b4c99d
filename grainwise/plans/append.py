"""Append rows to a stored table. Existing files are never rewritten, and each append is published atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from grainwise.errors import PublishError
from grainwise.model import Table
from grainwise.operators.key_ranges import compute_key_ranges
from grainwise.operators.numbering import with_row_number
from grainwise.operators.ordering import SortKey, build_sort_order
from grainwise.plans.lookups import get_lookup_copy_names, write_clustered
from grainwise.plans.screening import (
    IS_VALID,
    as_parents,
    check_rules,
    build_empty_quarantine,
    get_quarantine_name,
    build_quarantine_parts,
    validate_and_write,
)
from grainwise.session import run_in_parallel, materialize
from grainwise.sources.conform import COLUMN, REASON, conform_to_schema
from grainwise.sources.store import Part, Release, Store, StoredTable
from grainwise.sources.tables import publish


def append_validated(
    store: Store,
    table: Table,
    batch: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
    order: Sequence[SortKey] | None = None,
) -> DataFrame:
    """Insert the rows of a batch that keep the table's key, required columns and foreign keys intact.

    A row may bring its key, which must not be stored yet. Accepted rows without one are numbered in `order`
    (default: by their columns), without gaps, after the highest key stored or accepted. Refused rows go to
    the table's quarantine, once however often they are offered. Parent tables are read from the same store
    unless `parents` gives their rows, key first.

    Returns each distinct offered row with its `outcome`, 'inserted' or a reason from `screening`, and
    the `reject_column` at fault.
    """
    release, key = store.current(), col(table.key)
    if table.key not in batch.columns:
        batch = batch.withColumn(table.key, lit(None).cast("bigint"))
    typed_df, key_columns = conform_to_schema(batch, table), [
        table.key,
        *(field.name for field in table.foreign_keys),
    ]
    key_ranges = dict(
        zip(
            key_columns,
            run_in_parallel(
                store.spark,
                lambda column: compute_key_ranges(typed_df, column),
                key_columns,
            ),
            strict=True,
        )
    )

    def filter_to_key_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
        """Keep rows whose key (the first column) is within the batch's key ranges for any of `columns`."""
        return df.filter(
            reduce(or_, (key_ranges[name].contain(df.columns[0]) for name in columns))
        )

    def load_parent_keys(snapshot: Release) -> dict[str, DataFrame]:
        parent_keys = {}
        for name in {field.parent for field in table.foreign_keys}:
            parent_df = (
                parents[name] if parents and name in parents else snapshot.read(name)
            )
            fk_columns = [
                field.name for field in table.foreign_keys if field.parent == name
            ]
            parent_keys[name] = as_parents(
                filter_to_key_ranges(parent_df, fk_columns), parent_df.columns[0]
            )
        return parent_keys

    stored_table = release.table(table.name)
    valid_parts = []
    rejected_parts = []
    if key_ranges[table.key].spans:
        keyed_df = batch.filter(key.isNotNull())
        existing_df = filter_to_key_ranges(release.read(table.name), [table.key])
        validation = validate_and_write(
            store, keyed_df, table, load_parent_keys(release), stored=existing_df
        )
        valid_parts = [validation.kept]
        rejected_parts = build_quarantine_parts(
            store, table, validation, lambda: keyed_df
        )
        batch = batch.filter(key.isNull())
    if key_ranges[table.key].has_null:
        updated_table, typed_df = stored_table.adding(valid_parts), conform_to_schema(
            batch, table
        )
        parent_keys = load_parent_keys(release.following({table.name: updated_table}))
        checked_df = materialize(
            check_rules(
                typed_df.distinct(),
                table,
                parent_keys,
                typed_df,
                required=table.required[1:],
            )
        )
        valid_parts.append(
            _write_with_generated_keys(
                store,
                table,
                checked_df.filter(IS_VALID),
                order or table.columns[1:],
                updated_table,
            )
        )
        rejected_parts.append(
            store.write(
                get_quarantine_name(table), checked_df.filter(f"NOT {IS_VALID}")
            )
        )

    publish(
        release.following(
            _tables_with_appended_parts(release, table, valid_parts)
            | _quarantine_with_new_rejects(release, table, rejected_parts)
        )
    )
    result_df = store.read(
        build_empty_quarantine(table).schema, [*valid_parts, *rejected_parts]
    )
    return result_df.select(
        *table.columns, coalesce(REASON, lit("inserted")).alias("outcome"), COLUMN
    )


def append_with_generated_keys(
    store: Store, table: Table, new_rows: DataFrame, order: Sequence[SortKey]
) -> Release:
    """Append rows to an unvalidated table, generating keys in `order` after the current highest key.

    The rows are not validated, so this raises if the store holds a validated load. Use `append_validated` there.
    """
    release = store.current()
    if "control_line" in release.notes:
        raise PublishError(f"{store.path} holds a checked load; use append_checked")
    part = _write_with_generated_keys(
        store, table, new_rows, order, release.table(table.name)
    )
    return publish(
        release.following(_tables_with_appended_parts(release, table, [part]))
    )


def _write_with_generated_keys(
    store: Store,
    table: Table,
    df: DataFrame,
    order: Sequence[SortKey],
    stored_table: StoredTable,
) -> Part:
    """Write rows with generated keys. The highest key comes from the manifest, which avoids a table scan."""
    values_df = df.select(*table.columns[1:])
    keyed_df = with_row_number(
        values_df,
        build_sort_order(values_df, order),
        table.key,
        start=(stored_table.max_key or 0) + 1,
    )
    return store.write(table.name, keyed_df.to(table.schema), table.key)


def _tables_with_appended_parts(
    release: Release, table: Table, parts: list[Part]
) -> dict[str, StoredTable]:
    """Return the table and any of its lookup copies with the new parts appended."""
    updated_tables = {table.name: release.table(table.name).adding(parts)}
    for column, name in get_lookup_copy_names(table).items():
        if name in release.tables:
            updated_tables[name] = release.table(name).adding(
                [write_clustered(release.store, table, parts, column)]
            )
    return updated_tables


def _quarantine_with_new_rejects(
    release: Release, table: Table, parts: list[Part]
) -> dict[str, StoredTable]:
    """Return the quarantine table with the rejected rows appended, skipping any it already contains."""
    store = release.store
    name = get_quarantine_name(table)
    quarantine = release.tables.get(name, build_empty_quarantine(table))
    if quarantine.rows and any(part.rows for part in parts):
        parts = [
            store.write(
                name, store.read(quarantine.schema, parts).subtract(release.read(name))
            )
        ]
    return {name: quarantine.adding(parts)}
