"""Detect data skew: hot keys that have too many rows for one task.

Aggregations are unaffected, because Spark partially aggregates each key before the shuffle. Joins and
windows move all rows of a key to one task, so they use this module to decide which keys to split. Detection
is based on a sample and only affects partitioning: results are the same whichever keys are classified as hot.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, xxhash64

# A key is hot when its row count exceeds both half an average shuffle partition and this setting.
HOT_KEY_ROWS_CONF = "spark.grainwise.minHotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1000

# Sampled rows and salt buckets for a key at the hot threshold; larger keys get proportionally more.
_SAMPLED_ROWS = 50
_SALT_BUCKETS = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit or "b"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table scan is based on its file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash a single or composite key, which may be null. A collision only causes an extra key to be split."""
    return xxhash64(*keys)


class HotKeyDetector:
    """Detects hot values for several keys of one table from a single, lazily computed sample.

    This counts the rows and scans the key columns, unless the whole input is small enough for one task.
    The sample has about 100 rows per shuffle partition regardless of input size, so each key has at most
    about two hot values per partition. `partitions` overrides the session's shuffle partition count.
    """

    def __init__(
        self, rows: DataFrame, *keys: str | Sequence[str], partitions: int | None = None
    ) -> None:
        self.rows, self._partitions = rows, partitions
        self._keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]

    def hot_keys(self, key: Sequence[str]) -> dict[int, int]:
        """Map the `key_hash` of each hot value of `key` to its number of salt buckets."""
        return self._hot[self._keys.index(tuple(key))]

    @cached_property
    def _hot(self) -> list[dict[int, int]]:
        salt_counts: list[dict[int, int]] = [{} for _ in self._keys]
        if is_broadcastable(self.rows):
            return salt_counts
        conf = self.rows.sparkSession.conf
        row_count = self.rows.count()
        avg_partition_rows = row_count / (
            self._partitions or int(conf.get("spark.sql.shuffle.partitions"))
        )
        row_threshold = max(
            avg_partition_rows / 2,
            int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))),
        )
        if row_count <= row_threshold:
            return salt_counts
        sample_threshold = min(_SAMPLED_ROWS, row_threshold)
        hot_key_counts = (
            self.rows.select(array(*map(key_hash, self._keys)).alias("keys"))
            .sample(fraction=sample_threshold / row_threshold, seed=0)
            .select(posexplode("keys"))
            .groupBy("pos", "col")
            .count()
            .filter(col("count") > sample_threshold)
        )
        for key_index, hash_value, sample_count in hot_key_counts.collect():
            salt_counts[key_index][hash_value] = math.ceil(
                _SALT_BUCKETS * sample_count / sample_threshold
            )
        return salt_counts


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Detect the hot values of a single key; see `HotKeyDetector.hot_keys`."""
    return HotKeyDetector(rows, key).hot_keys(key)
