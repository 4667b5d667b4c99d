"""Profile the join cardinality, fan-out and skew of each foreign key before aggregating over the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, struct, try_divide

from grainwise.operators.fanout import (
    approximate_distinct,
    find_frequent_keys,
    join_profile,
)
from grainwise.quality.delivery import iter_foreign_keys, iter_tables, build_report

# These tables do not grow with activity, so they are excluded from hot key detection.
CATALOGUE_TABLES = ("retail_categories", "retail_products")


def relation_profiles(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Return exact join statistics for each foreign key: row counts, unmatched rows and maximum fan-out."""
    metrics = [
        "parent_rows",
        "child_rows",
        "joined_rows",
        "unmatched_children",
        "childless_parents",
        "max_children",
    ]
    findings = []
    for child, field in iter_foreign_keys(spark, root, only):
        parent = child.parent(field)
        profile = join_profile(parent.rows, parent.table.key, child.rows, field.name)
        findings.append(child.label(profile.select(*metrics), field))
    return build_report(
        spark,
        findings,
        "column_name string, " + ", ".join(f"{name} bigint" for name in metrics),
    )


def distinct_parent_counts(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Return the exact distinct count of each foreign key, including values with no matching parent."""
    findings = [
        child.label(child.rows.agg(count_distinct(field.name)), field)
        for child, field in iter_foreign_keys(spark, root, only)
    ]
    return build_report(spark, findings, "column_name string, distinct_parents bigint")


def fanout_estimates(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Estimate the distinct count and mean join fan-out of each foreign key.

    Each table is scanned once, and only sketches are shuffled.
    """
    findings = []
    for child in iter_tables(spark, root, only):
        if columns := [field.name for field in child.table.foreign_keys]:
            aggregates = [
                struct(
                    count(name).alias("child_rows"),
                    approximate_distinct(name).alias("distinct_parents"),
                )
                for name in columns
            ]
            per_column = (
                child.rows.agg(*aggregates)
                .toDF(*columns)
                .unpivot([], columns, "column_name", "figures")
            )
            findings.append(child.label(per_column.select("column_name", "figures.*")))
    estimates = build_report(
        spark,
        findings,
        "column_name string, child_rows bigint, distinct_parents bigint",
    )
    return estimates.withColumn(
        "mean_fanout", try_divide("child_rows", "distinct_parents")
    )


def hot_join_keys(
    spark: SparkSession, root: str, share: float = 0.0175, only: str | None = None
) -> DataFrame:
    """Find skewed join keys: parent keys that account for a large share of a child table's rows.

    With the default share, every key in at least 2% of the rows is reported, and none in fewer than 1.5%.
    """
    findings = [
        child.label(find_frequent_keys(child.rows, field.name, share), field)
        for child, field in iter_foreign_keys(spark, root, only)
        if child.name not in CATALOGUE_TABLES
    ]
    return build_report(
        spark,
        findings,
        "column_name string, key_value bigint, row_estimate bigint, non_null_rows bigint",
    )
