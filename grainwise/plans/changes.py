"""Diff a new delivery against the published load without publishing the delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from grainwise.model import Dataset, Table
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.operators.spread import estimate_partition_count, repartition_by_keys
from grainwise.plans.load import get_or_load_release, resolve_dataset
from grainwise.plans.screening import get_quarantine_name
from grainwise.plans.staging import stage_delivery
from grainwise.session import JobPool
from grainwise.sources.extracts import Delivery
from grainwise.sources.store import Release, Store

LATER_DELIVERY_PREFIX = "later_"


def load_current_and_candidate(
    spark: SparkSession, root: str, name: str, offered: str | None
) -> tuple[Release, Release]:
    """Return a dataset's current release and a candidate release staged in scratch space from a new delivery.

    `root` is either a warehouse or a directory of extracts, which are first published to scratch space. The new
    extracts are read from the `offered` directory or, if there is none, from `root` with the prefix `later_`.
    """
    delivery = Delivery(
        spark,
        offered or root,
        resolve_dataset(spark, root, name),
        "" if offered else LATER_DELIVERY_PREFIX,
    )
    with JobPool(spark, 1) as pool:
        staging_future = pool.submit(stage_delivery, Store(spark), delivery)
        return get_or_load_release(spark, root, name), staging_future.result().release


def diff_table_by_key(old: Release, new: Release, table: Table) -> DataFrame:
    """Return `row_key`, `change`, `changed_columns` and `rejected` for each key whose valid row differs."""
    key = col(table.key).cast("bigint").alias("row_key")
    old_df = old.read(table.name).select(key, struct("*").alias("old"))
    rejected_df = (
        new.read(get_quarantine_name(table))
        .select(key)
        .distinct()
        .withColumn("rejected", lit(True))
    )
    new_df = (
        new.read(table.name)
        .select(key, struct("*").alias("new"))
        .unionByName(rejected_df, allowMissingColumns=True)
    )
    num_partitions = estimate_partition_count(
        old.read(table.name).union(new.read(table.name))
    )
    old_df, new_df = (
        repartition_by_keys(df, ["row_key"], num_partitions) for df in (old_df, new_df)
    )

    changed_columns = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in table.columns
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, "row_key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "row_key",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            col("rejected").isNotNull().alias("rejected"),
        )
    )


def delivery_changes(
    spark: SparkSession, root: str, dataset: str = "ledger", offered: str | None = None
) -> DataFrame:
    """Return the keys that a new full delivery would add, change or remove in the published load.

    Each delivery is validated independently. A published key that the new delivery contains but rejects counts
    as removed and is flagged `rejected`. See `load_current_and_candidate` for `root` and `offered`.
    """
    old, new = load_current_and_candidate(spark, root, dataset, offered)
    definition = Dataset.from_dict(old.notes["dataset"])
    return union_by_position(
        with_labels(
            diff_table_by_key(old, new, table), table_name=definition.full_name(table)
        )
        for table in definition.tables
    )
