"""Extract a subset of a dataset while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from grainwise.model import Table
from grainwise.operators.hierarchy import resolve_ancestry
from grainwise.operators.joins import lookup
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.operators.skew import HotKeyDetector
from grainwise.sources.tables import Tables, open_extracts


def write_subset(
    source: Tables, seed_dfs: Mapping[str, DataFrame], folder: str
) -> Tables:
    """Write the rows in `seed_dfs`, and every row they transitively reference, as a delivery.

    Tables are processed children first, so each is read once, after all references to it are known.
    """
    dataset, spark = source.dataset, source.spark
    referenced_keys: dict[str, list[DataFrame]] = {
        table.name: [] for table in dataset.tables
    }
    for table in reversed(dataset.tables):
        path = f"{folder}/{dataset.full_name(table)}.parquet"
        _select_with_ancestors(
            source, table, seed_dfs.get(table.name), referenced_keys[table.name]
        ).select(*table.columns).write.parquet(path)
        for field in table.foreign_keys:
            referenced_keys[field.parent].append(
                spark.read.parquet(path).select(field.name)
            )
    return open_extracts(spark, folder, dataset)


def _select_with_ancestors(
    source: Tables,
    table: Table,
    seed_df: DataFrame | None,
    referenced_keys: list[DataFrame],
) -> DataFrame:
    """Select the seed rows and the referenced rows, plus their ancestors if the table is self-referencing."""
    df = source.rows(table.name)
    self_ref_column = next(
        (field.name for field in table.foreign_keys if field.parent == table.name), None
    )
    seed_df = df.limit(0) if seed_df is None else seed_df
    if not referenced_keys and not self_ref_column:
        return seed_df
    keys = union_by_position([seed_df.select(table.key), *referenced_keys]).distinct()
    if self_ref_column:
        ancestry = resolve_ancestry(df, table.key, self_ref_column).join(
            keys, table.key, "left_semi"
        )
        keys = ancestry.select(explode("chain").alias(table.key)).distinct()
    return df.join(keys, table.key, "left_semi")


def build_row_inventory(tables: Tables) -> DataFrame:
    """List the `table_name` and `row_key` of every row, with an `orphan` flag for unmatched foreign keys."""

    def build_table_inventory(table: Table) -> DataFrame:
        df = tables.delivered(table.name)
        orphan_conditions = [lit(False)]
        hot_key_detector = HotKeyDetector(
            df, *(field.name for field in table.foreign_keys)
        )
        for field in table.foreign_keys:
            parent = tables.dataset.table(field.parent)
            match_column = f"_found_{field.name}"
            parent_keys = tables.delivered(parent.name).select(
                col(parent.key).alias(field.name), lit(True).alias(match_column)
            )
            df = lookup(
                df, parent_keys.distinct(), field.name, "left", probe=hot_key_detector
            )
            orphan_conditions.append(
                col(field.name).isNotNull() & col(match_column).isNull()
            )
        inventory = df.select(
            col(table.key).cast("bigint").alias("row_key"),
            reduce(or_, orphan_conditions).alias("orphan"),
        )
        return with_labels(inventory, table_name=tables.dataset.full_name(table))

    return union_by_position(map(build_table_inventory, tables.dataset.tables))
