"""Publish tables as is, along with their documentation, and build a data dictionary from a release."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from grainwise.model import Dataset, Table
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.lookups import cluster_by_column
from grainwise.session import run_in_parallel, create_literal_df
from grainwise.sources.conform import require_columns
from grainwise.sources.store import Release, Store, StoredTable
from grainwise.sources.tables import publish


def publish_tables(
    store: Store,
    tables: Mapping[Table, DataFrame],
    for_lookups: bool = False,
    dataset: Dataset | None = None,
) -> Release:
    """Publish tables with their grain and column comments, replacing earlier versions. Rows are not validated.

    `for_lookups` emulates foreign key indexes at the cost of a shuffle: files are clustered by the first
    foreign key, and the others get Parquet bloom filters. If `dataset` is given, its tables and views are
    also registered in the release's namespace.
    """

    def write_table(table: Table) -> StoredTable:
        require_columns(tables[table].columns, table)
        df, options = tables[table].to(table.schema), {}
        if for_lookups and table.foreign_keys:
            cluster_column, *bloom_filter_columns = (
                field.name for field in table.foreign_keys
            )
            df = cluster_by_column(df, cluster_column)
            options = {
                f"parquet.bloom.filter.enabled#{name}": "true"
                for name in bloom_filter_columns
            }
        return StoredTable(
            table.schema,
            table.grain,
            (store.write(table.name, df, table.key, **options),),
        )

    release = store.current()
    stored_tables = run_in_parallel(store.spark, write_table, list(tables))
    tables_by_name = {
        table.name: stored_table
        for table, stored_table in zip(tables, stored_tables, strict=True)
    }
    return publish(
        release.following(
            tables_by_name, **({"dataset": asdict(dataset)} if dataset else {})
        )
    )


def build_data_dictionary(release: Release) -> DataFrame:
    """Return one row per stored column with its schema metadata, row count and non-null count."""
    metadata_df = create_literal_df(
        release.store.spark,
        [
            (
                name,
                field.name,
                position,
                field.dataType.simpleString(),
                field.metadata.get("required", False),
            )
            + (table.comment, field.metadata.get("comment") or None)
            for name, table in release.tables.items()
            for position, field in enumerate(table.schema, start=1)
        ],
        "table_name string, column_name string, position int, data_type string, required boolean, "
        "grain string, column_comment string",
    )

    def count_non_nulls(name: str) -> DataFrame:
        df = release.read(name)
        counts_df = df.selectExpr(
            "count(*) AS _rows",
            *(f"count(`{column}`) AS `{column}`" for column in df.columns),
        )
        return with_labels(
            counts_df.unpivot("_rows", df.columns, "column_name", "non_null_count"),
            table_name=name,
        )

    stats_df = union_by_position(
        map(count_non_nulls, release.tables)
    ).withColumnRenamed("_rows", "row_count")
    return metadata_df.join(stats_df, ["table_name", "column_name"]).select(
        *metadata_df.columns[:5],
        "row_count",
        "non_null_count",
        "grain",
        "column_comment",
    )
