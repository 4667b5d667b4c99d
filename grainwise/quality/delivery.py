"""Iterate over the tables and foreign keys of a delivery, and combine findings into a report."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grainwise.datasets import DATASETS
from grainwise.model import Field, Table
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.load import get_dataset_store, find_datasets
from grainwise.session import create_literal_df
from grainwise.sources.tables import Tables, open_dataset, open_extracts, open_release


@dataclass(frozen=True)
class DeliveredTable:
    """One table of a delivery."""

    source: Tables
    table: Table

    @property
    def name(self) -> str:
        return self.source.dataset.full_name(self.table)

    @property
    def rows(self) -> DataFrame:
        """The rows as delivered, including duplicates."""
        return self.source.delivered(self.table.name)

    def parent(self, foreign_key: Field) -> DeliveredTable:
        return DeliveredTable(
            self.source, self.source.dataset.table(foreign_key.parent)
        )

    def label(self, findings: DataFrame, field: Field | None = None) -> DataFrame:
        """Prepend a `table_name` column to `findings`, plus `column_name` if a field is given."""
        return with_labels(
            findings,
            table_name=self.name,
            **({"column_name": field.name} if field else {}),
        )


def iter_tables(
    spark: SparkSession, root: str, only: str | None = None
) -> Iterator[DeliveredTable]:
    """Yield the tables of all built-in datasets, or of the dataset named by `only`, which may be user-defined."""
    if only is None:
        sources = [open_dataset(spark, root, dataset) for dataset in DATASETS]
    elif (release := get_dataset_store(spark, root, only).current()).number:
        sources = [open_release(release)]
    else:
        sources = [
            open_extracts(spark, root, dataset)
            for dataset in find_datasets(spark, root, only)
        ]
    for source in sources:
        for table in source.dataset.tables:
            yield DeliveredTable(source, table)


def iter_foreign_keys(
    spark: SparkSession, root: str, only: str | None = None
) -> Iterator[tuple[DeliveredTable, Field]]:
    """Yield a (child table, field) pair for each foreign key."""
    for child in iter_tables(spark, root, only):
        for field in child.table.foreign_keys:
            yield child, field


def build_report(
    spark: SparkSession, findings: Iterable[DataFrame], columns_ddl: str
) -> DataFrame:
    """Union labelled findings, if any, by position. The schema is `table_name` followed by `columns_ddl`."""
    return union_by_position(
        [create_literal_df(spark, [], f"table_name string, {columns_ddl}"), *findings]
    )
