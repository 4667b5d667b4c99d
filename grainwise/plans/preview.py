"""Dry-run a load to find the rows it would reject, without writing or publishing any table."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grainwise.model import Dataset, Table
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.screening import REJECT_DISTANCE_COLUMN, IS_VALID, screen
from grainwise.session import JobPool, materialize
from grainwise.sources.conform import REASON
from grainwise.sources.extracts import Delivery


def preview_rejections(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Return `table_name`, `row_key`, `reason` and `distance` for each key that a load would reject."""
    delivery = Delivery(spark, root, dataset)
    parent_tables = {name for table in dataset.tables for name in table.parents}
    futures: dict[str, Future[DataFrame]] = {}

    def validate_table(table: Table) -> DataFrame:
        checked_df = screen(
            delivery.rows(table),
            table,
            {name: futures[name].result() for name in table.parents},
        )
        status_df = checked_df.select(
            col(table.key).alias("key"), REASON, REJECT_DISTANCE_COLUMN
        )
        return materialize(status_df) if table.name in parent_tables else status_df

    with JobPool(spark, len(dataset.tables)) as pool:
        for table in dataset.tables:
            futures[table.name] = pool.submit(validate_table, table)
    rejected_df = union_by_position(
        with_labels(
            futures[table.name].result().filter(f"NOT {IS_VALID}"),
            table_name=dataset.full_name(table),
        )
        for table in dataset.tables
    )
    return rejected_df.toDF("table_name", "row_key", "reason", "distance")
