"""Constraint checks that return their violations as DataFrames.

Parquet does not enforce primary key, NOT NULL or foreign key constraints. An empty result means the
constraint holds; `gates` raises an error on a non-empty one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from grainwise.functions.casts import exact_cast_sql
from grainwise.functions.temporal import parse_sql
from grainwise.functions.text import quote_identifiers, quote_literal
from grainwise.model import Field, parse_data_type
from grainwise.operators.joins import lookup
from grainwise.operators.reshape import unpivot_measures, union_by_position
from grainwise.operators.sieve import split_by_bloom_filter
from grainwise.operators.skew import is_broadcastable
from grainwise.session import materialize_with_aggregate


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def find_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the values of `key` that contain a null or are duplicated, with their `row_count`.

    `extra_aggregates` are computed for each such value and added to the result.
    """
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"), *extra_aggregates)
    return key_counts.filter((col("row_count") > 1) | any_null(key))


def row_hash_sql(columns: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of the columns. Spark's hash skips nulls, so null flags are hashed too."""
    return (
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )


def rows_differ(columns: Sequence[str]) -> Column:
    """Return a fixed-size aggregate that checks whether a group's rows differ. The false negative rate is 2**-64."""
    return expr(f"min({row_hash_sql(columns)}) != max({row_hash_sql(columns)})")


def find_duplicate_keys(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Find null or duplicate keys in the given tables. Each table's first column must be its key.

    All tables share one shuffle, which carries only keys and row hashes. Full rows are re-read only for
    keys with conflicting rows.

    Returns:
        A DataFrame of `table_name`, `key_value` and `row_count` for the keys whose rows are all identical,
        and a mapping from each table with conflicts to its conflicting rows.
    """
    row_hashes = union_by_position(
        df.selectExpr(
            f"{quote_literal(name)} AS table_name",
            f"CAST(`{df.columns[0]}` AS BIGINT) AS key_value",
            f"{row_hash_sql(df.columns)} AS hash",
        )
        for name, df in tables.items()
    )
    has_conflict = (F.min("hash") != F.max("hash")).alias("differs")
    violations = find_key_violations(
        row_hashes, ["table_name", "key_value"], has_conflict
    )
    bad_keys, conflict_tables = materialize_with_aggregate(
        violations, expr("collect_set(IF(differs, table_name, NULL))")
    )

    def get_conflicting_rows(name: str) -> DataFrame:
        key = tables[name].columns[0]
        conflict_keys = bad_keys.filter(
            col("differs") & (col("table_name") == name)
        ).select(col("key_value").alias(key))
        return lookup(tables[name], conflict_keys, key, "left_semi", nulls_match=True)

    return bad_keys.filter("NOT differs").drop("differs"), {
        name: get_conflicting_rows(name) for name in sorted(conflict_tables)
    }


def count_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` and the number of `distinct_rows` for each key."""
    versions = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    return versions.groupBy(key).agg(
        expr("sum(_copies) AS row_count"), expr("count(*) AS distinct_rows")
    )


def find_conflicting_columns(df: DataFrame, key: str) -> DataFrame:
    """For each non-null key, return every `column_name` with conflicting values and its distinct `value_count`."""
    value_columns = [name for name in df.columns if name != key]
    versions = df.filter(col(key).isNotNull()).select(
        key, *(col(name).cast("string") for name in value_columns)
    )
    distinct_values = versions.unpivot(
        key, value_columns, "column_name", "value"
    ).distinct()
    return (
        distinct_values.groupBy(key, "column_name")
        .agg(count("*").alias("value_count"))
        .filter("value_count > 1")
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name` and `null_count` for each of the columns, using a single scan."""
    null_counts = df.selectExpr(
        *(f"count(*) - count(`{name}`) AS `{name}`" for name in columns)
    )
    return unpivot_measures(null_counts, "bigint", "column_name", "null_count")


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return distinct child rows with no matching parent, with their `row_count`. Null foreign keys are allowed.

    If the parent keys are too large to broadcast, only the distinct foreign keys are joined to them, and a
    Bloom filter then drops valid children before the shuffle. Each missing key is spread over up to 64 salt
    buckets to avoid skew.
    """
    parent_keys = parents.select(col(key).alias(foreign_key))
    columns = children.columns
    non_null_children = children.filter(col(foreign_key).isNotNull())
    row_count = count("*").alias("row_count")
    if is_broadcastable(parent_keys):
        return (
            non_null_children.join(parent_keys, foreign_key, "left_anti")
            .groupBy(*columns)
            .agg(row_count)
        )

    salt_sql = f"pmod(hash({quote_identifiers(columns)}), 64)"
    referenced_keys = non_null_children.groupBy(foreign_key).agg(
        expr(f"bit_or(shiftleft(1L, {salt_sql})) AS _salts")
    )
    missing_keys = referenced_keys.join(
        parent_keys.distinct(), foreign_key, "left_anti"
    )
    used_salts_sql = (
        "explode(filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)) AS _salt"
    )
    salted_keys = missing_keys.selectExpr(f"`{foreign_key}`", used_salts_sql)
    candidates = (
        split_by_bloom_filter(non_null_children, salted_keys, foreign_key)[0]
        .groupBy(*columns)
        .agg(row_count)
    )
    return (
        candidates.withColumn("_salt", expr(salt_sql))
        .join(salted_keys, [foreign_key, "_salt"])
        .select(*candidates.columns)
    )


def find_invalid_values(df: DataFrame, field: Field) -> DataFrame:
    """Return rows where the field cannot be cast exactly to its declared type, or parsed as its date or time."""
    if field.holds:
        conversion_sql = parse_sql(field.name, field.holds)
    else:
        conversion_sql = exact_cast_sql(
            field.name, df.schema[field.name].dataType, parse_data_type(field.type)
        )
    return df.filter(f"`{field.name}` IS NOT NULL AND {conversion_sql} IS NULL")
