"""Decompose a flat table into one table per entity and verify that the decomposition is lossless."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from grainwise.operators.gates import require_no_violations
from grainwise.operators.joins import lookup
from grainwise.operators.numbering import with_row_number
from grainwise.operators.ordering import build_sort_order
from grainwise.session import JobPool, run_in_parallel
from grainwise.sources.store import Release, Store, StoredTable


@dataclass(frozen=True)
class Entity:
    """One table of a decomposition: the distinct values of `key` and `attributes` in the flat table.

    If `new_key` is set, it names a surrogate key numbered from 1 in `key` order. Later entities
    reference the surrogate key instead of the natural key columns.
    """

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    new_key: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.attributes


def decompose(flat_df: DataFrame, entities: Sequence[Entity], store: Store) -> Release:
    """Write one table per entity, parents first, and publish them if joining them reproduces `flat_df`.

    `flat_df` is scanned once per entity, so it should be materialized. Raises IntegrityError if the
    join loses or adds rows, which can happen when a key does not determine its attributes.
    """
    base_release = store.current()
    write_futures: dict[str, Future[StoredTable]] = {}

    def read_entity(entity: Entity) -> DataFrame:
        stored_table = write_futures[entity.name].result()
        return store.read(stored_table.schema, stored_table.parts)

    def write_entity(
        entity: Entity, preceding_entities: Sequence[Entity]
    ) -> StoredTable:
        entity_df = flat_df.select(*entity.columns).distinct()
        if entity.new_key:
            entity_df = with_row_number(
                entity_df, build_sort_order(entity_df, entity.columns), entity.new_key
            )
        for parent in preceding_entities:
            if parent.new_key and set(parent.key) <= set(entity_df.columns):
                key_mapping_df = read_entity(parent).select(*parent.key, parent.new_key)
                entity_df = lookup(
                    entity_df,
                    key_mapping_df,
                    parent.key,
                    probe=flat_df,
                    nulls_match=True,
                ).drop(*parent.key)
        grain = f"One row for each {', '.join(entity.key)}."
        return StoredTable(
            entity_df.schema,
            grain,
            (store.write(entity.name, entity_df, entity.new_key),),
        )

    with JobPool(flat_df.sparkSession, len(entities)) as pool:
        for index, entity in enumerate(entities):
            write_futures[entity.name] = pool.submit(
                write_entity, entity, entities[:index]
            )
    rejoined_df = rejoin(
        entities, {entity.name: read_entity(entity) for entity in entities}
    )
    # Compare checksums first to avoid shuffling both tables; compare rows only if the checksums differ.
    expected_checksum, actual_checksum = run_in_parallel(
        flat_df.sparkSession, checksum, [flat_df, rejoined_df.select(*flat_df.columns)]
    )
    if expected_checksum != actual_checksum:
        require_no_violations(
            find_rejoin_mismatches(flat_df, rejoined_df),
            "the tables do not join back to the flat table",
        )
    return base_release.update_with(
        {name: future.result() for name, future in write_futures.items()}
    )


def rejoin(entities: Sequence[Entity], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the tables of a decomposition on their shared columns using null-safe equality.

    Each table is joined to its own parents first, so the largest table, which comes last, goes through
    the fewest joins.
    """
    pending: dict[Entity, DataFrame] = {}
    for entity in entities:
        entity_df = joined_df = tables[entity.name]
        while parent := next(
            (
                other
                for other in pending
                if _get_join_keys(other) <= set(joined_df.columns)
            ),
            None,
        ):
            parent_df = pending.pop(parent)
            join_keys = [
                name for name in parent_df.columns if name in joined_df.columns
            ]
            probe_df = entity_df if set(join_keys) <= set(entity_df.columns) else None
            joined_df = lookup(
                joined_df, parent_df, join_keys, probe=probe_df, nulls_match=True
            )
        pending[entity] = joined_df
    if len(pending) > 1:
        raise ValueError(
            f"no later entity holds the key of {[entity.name for entity in pending][:-1]}"
        )
    return pending[entities[-1]]


def _get_join_keys(entity: Entity) -> set[str]:
    return {entity.new_key} if entity.new_key else set(entity.key)


def checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the 64-bit row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in rows.columns)
    return rows.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(38, 0)))"
    ).first()


def find_rejoin_mismatches(flat_df: DataFrame, rejoined_df: DataFrame) -> DataFrame:
    """Return rows that are missing, duplicated or extra in `rejoined_df` relative to `flat_df`, in one shuffle."""
    combined_df = flat_df.select("*", lit(0).alias("_rejoined")).union(
        rejoined_df.select(*flat_df.columns, lit(1))
    )
    counts_df = combined_df.groupBy(*flat_df.columns).agg(
        (F.min("_rejoined") == 0).alias("in_flat"),
        F.sum("_rejoined").alias("times_rejoined"),
    )
    return counts_df.filter(~col("in_flat") | (col("times_rejoined") != 1))
