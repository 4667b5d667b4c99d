"""Scale the partition count with table size for operations where a task has to hold all its rows.

Spark sizes tasks by compressed bytes, but narrow rows take dozens of times more space in a sort or hash table.
Partial aggregation does not reduce a nearly unique key before the shuffle, so such rows are repartitioned first.
This only affects partitioning: results are the same for any number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from grainwise.operators.skew import (
    HotKeyDetector,
    estimate_size_bytes,
    hot_keys,
    key_hash,
)

# Target input size per task, in bytes of stored Parquet.
TASK_BYTES_CONF = "spark.grainwise.storedBytesPerTask"
DEFAULT_TASK_BYTES = 4 << 20

# The partition count exceeds this cap only if `spark.sql.shuffle.partitions` is set higher.
_MAX_PARTITIONS = 20_000
# Spark reports a huge default size for sources that have no size statistics.
_UNKNOWN_SIZE_BYTES = 1 << 50


def estimate_partition_count(scan: DataFrame) -> int | None:
    """Return the partition count for a table scan, or None if Spark's default is enough or the size is unknown."""
    spark = scan.sparkSession
    size_bytes = estimate_size_bytes(scan)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = 1 + size_bytes // int(
        spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES))
    )
    if (
        required_partitions
        <= min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        or size_bytes >= _UNKNOWN_SIZE_BYTES
    ):
        return None
    return max(shuffle_partitions, min(required_partitions, _MAX_PARTITIONS))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Hash-partition by `keys` if `partitions` is set. A later groupBy or join on them reuses the partitioning."""
    return df.repartition(partitions, *keys) if partitions else df


def repartition_for_grouping(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a table scan based on its size, unless it has a hot key that Spark should pre-aggregate first."""
    partitions = estimate_partition_count(scan)
    return (
        scan
        if not partitions or hot_keys(scan, keys)
        else repartition_by_keys(scan, keys, partitions)
    )


def aggregate_by_key(
    scan: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `scan.groupBy(keys).agg(...)`, repartitioned by scan size. Only hot keys are aggregated before the shuffle."""
    partitions = estimate_partition_count(scan)
    hot_key_hashes = (
        HotKeyDetector(scan, keys, partitions=partitions).hot_keys(keys)
        if partitions
        else {}
    )
    if not hot_key_hashes:
        return (
            repartition_by_keys(scan, keys, partitions).groupBy(*keys).agg(*aggregates)
        )
    is_hot = key_hash(keys).isin(list(hot_key_hashes))
    non_hot_aggregates = (
        repartition_by_keys(scan.filter(~is_hot), keys, partitions)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return non_hot_aggregates.union(scan.filter(is_hot).groupBy(*keys).agg(*aggregates))
