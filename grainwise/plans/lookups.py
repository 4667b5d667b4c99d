"""A clustered storage layout that emulates foreign key indexes, and the lookups that use it.

A table is clustered by its first foreign key, with one clustered copy for each additional foreign key. This
colocates the rows of each parent, so a lookup can use Parquet statistics to skip unrelated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from grainwise.model import Table
from grainwise.sources.store import Part, Release, Store


def get_lookup_copy_names(table: Table) -> dict[str, str]:
    """Map each foreign key except the first to the name of its clustered copy in a release."""
    return {
        field.name: f"{table.name}_by_{field.name}" for field in table.foreign_keys[1:]
    }


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Sort rows by a column. Breaking ties by input partition ID lets a skewed value span several files."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(column, "_origin")
        .drop("_origin")
    )


def write_clustered(
    store: Store, table: Table, parts: Sequence[Part], column: str
) -> Part:
    """Write a copy of the stored parts, clustered by one foreign key."""
    clustered_df = cluster_by_column(store.read(table.schema, parts), column)
    return store.write(
        get_lookup_copy_names(table).get(column, table.name), clustered_df, table.key
    )


def lookup_by_foreign_key(
    release: Release, table: Table, column: str, keys: Sequence[int]
) -> DataFrame:
    """Return the published rows whose foreign key `column` is in `keys`. The layout only affects how much is read."""
    copy_name = get_lookup_copy_names(table).get(table.field(column).name)
    return release.read(
        copy_name if copy_name in release.tables else table.name
    ).filter(col(column).isin(list(keys)))
