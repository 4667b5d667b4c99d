"""Foreign key joins that tolerate skew, where one parent has a large share of the children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from grainwise.operators.skew import HotKeyDetector, is_broadcastable, key_hash
from grainwise.operators.spread import repartition_by_keys
from grainwise.session import create_literal_df

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    children: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | HotKeyDetector | None = None,
    nulls_match: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join children to their parents, salting hot keys so that none is sent to a single task.

    The result is equivalent to `children.join(parents, on, how)`. Broadcastable parents are joined
    directly. Otherwise the children of each hot key are spread over several salt buckets, and only
    the parents of those keys are replicated.

    Args:
        probe: a DataFrame with the same key distribution as `children`, to sample instead. Pass the
            table scan when `children` is the output of a shuffle, which sampling would run twice, or a
            `HotKeyDetector` to share one sample across several joins.
        nulls_match: whether to use null-safe equality on the join keys.
        partitions: the number of join partitions, unless the parents are broadcast. See `estimate_partition_count`.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(probe, HotKeyDetector):
        probe = HotKeyDetector(children if probe is None else probe, join_keys)
    salt_counts = (
        {}
        if is_broadcastable(probe.rows) or is_broadcastable(parents)
        else probe.hot_keys(join_keys)
    )
    if salt_counts:
        children, parents = _salt_hot_keys(children, parents, join_keys, salt_counts)
        join_keys.append("_salt")
    if partitions and not is_broadcastable(parents):
        children = repartition_by_keys(children, join_keys, partitions)
        parents = repartition_by_keys(parents, join_keys, partitions)
    joined = equi_join(children, parents, join_keys, how, nulls_match)
    return joined.drop("_salt") if salt_counts else joined


def _salt_hot_keys(
    children: DataFrame,
    parents: DataFrame,
    join_keys: list[str],
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    # Small enough to broadcast: at most about two rows per shuffle partition.
    salt_counts_df = broadcast(
        create_literal_df(
            children.sparkSession, salt_counts.items(), "_key bigint, _pieces int"
        )
    )
    # Equal numbers of different widths hash differently, so cast both sides to the children's key types.
    hashed_key = key_hash(
        [col(key).try_cast(children.schema[key].dataType) for key in join_keys]
    )
    num_salts = coalesce("_pieces", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", hashed_key).join(salt_counts_df, "_key", "left")

    # Hashing the input partition ID spreads exact duplicates. Unlike a random salt, it is stable across retries.
    salt = pmod(F.hash(*children.columns, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        with_salt_count(children).select(*children.columns, salt.alias("_salt")),
        with_salt_count(parents).select(*parents.columns, all_salts.alias("_salt")),
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    """Join on columns with the same names, using null-safe equality if `nulls_match` is set."""
    if not nulls_match:
        return left.join(right, list(join_keys), how)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in join_keys]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_childless_parents(
    parents: DataFrame, children: DataFrame, key: str, foreign_key: str | None = None
) -> DataFrame:
    """Return parents that no child references. Unlike NOT IN, a null foreign key does not empty the result."""
    referenced_keys = children.select(col(foreign_key or key).alias(key)).distinct()
    return parents.join(referenced_keys, key, "left_anti")


def join_parent(
    nodes: DataFrame,
    key: str,
    parent_key: str,
    column_aliases: dict[str, str],
    keep_roots: bool = True,
) -> DataFrame:
    """Self-join to add columns from each row's parent, renamed according to `column_aliases`."""
    parents = nodes.select(
        col(key).alias(parent_key),
        *(col(old).alias(new) for old, new in column_aliases.items()),
    )
    joined = lookup(nodes, parents, parent_key, "left" if keep_roots else "inner")
    return joined.select(*nodes.columns, *column_aliases.values())
