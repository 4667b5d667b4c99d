"""Simulate load failures on real extracts and the cluster's own storage, and report what readers see.

Atomic publishing depends on file system guarantees, so test it before relying on it. The drills run
in scratch space and do not touch any live warehouse or namespace.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from grainwise.datasets import LEDGER, RETAIL
from grainwise.model import Dataset
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.load import LoadRejectedError, publish_load
from grainwise.plans.staging import stage_dataset
from grainwise.session import create_literal_df
from grainwise.sources.store import Store


class _SimulatedCrash(Exception):
    """Raised to simulate a crash between two table writes."""


def _count_visible_rows(store: Store, dataset: Dataset) -> DataFrame:
    """Count the rows of each table that are visible to a reader opening the store now."""
    release = store.current()
    count_dfs = []
    for table in dataset.tables:
        parts = release.tables[table.name].parts if table.name in release.tables else ()
        count_df = store.read(table.schema, parts).agg(count("*").alias("visible_rows"))
        count_dfs.append(with_labels(count_df, table_name=dataset.full_name(table)))
    return union_by_position(count_dfs)


def restart_drill(
    spark: SparkSession, root: str, dataset: Dataset = RETAIL
) -> DataFrame:
    """Interrupt a load before its last table, restart it, and report the visible row counts at both stages."""
    store = Store(spark)

    def crash_before_last_table(table_name: str) -> None:
        if table_name == dataset.tables[-1].name:
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        stage_dataset(store, root, dataset, crash_before_last_table)
    after_crash_df = with_labels(_count_visible_rows(store, dataset), stage="stopped")
    publish_load(stage_dataset(store, root, dataset))
    return after_crash_df.union(
        with_labels(_count_visible_rows(store, dataset), stage="restarted")
    )


def strict_load_drill(
    spark: SparkSession, root: str, dataset: Dataset = LEDGER
) -> DataFrame:
    """Publish the valid rows, attempt a strict load of the raw extracts, and report what remains visible."""
    store = Store(spark)
    publish_load(stage_dataset(store, root, dataset))
    staged = stage_dataset(store, root, dataset)
    try:
        publish_load(staged, strict=True)
        is_rejected = False
    except LoadRejectedError:
        is_rejected = True

    table_stats = []
    for table in dataset.tables:
        validation = staged.screened[table.name]
        bad_row_count = validation.offered_rows - validation.kept.rows
        table_stats.append(
            (
                dataset.full_name(table),
                validation.offered_rows,
                bad_row_count,
                is_rejected,
            )
        )
    stats_df = create_literal_df(
        spark,
        table_stats,
        "table_name string, offered_rows bigint, bad_rows bigint, refused boolean",
    )
    return stats_df.join(_count_visible_rows(store, dataset), "table_name")
