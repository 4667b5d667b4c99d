"""Validate a delivery against its dataset declarations without loading it.

Each check returns a report and raises on violations only if `enforce` is set. Rows are counted as
delivered, including duplicates. `only` restricts a check to one dataset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from grainwise.functions.temporal import parse_sql
from grainwise.model import Table
from grainwise.operators.constraints import (
    count_versions,
    find_conflicting_columns,
    count_nulls,
    find_orphans,
    find_duplicate_keys,
    find_invalid_values,
)
from grainwise.operators.gates import (
    compare_metrics,
    require_match,
    require_no_violations,
)
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.quality.delivery import iter_foreign_keys, iter_tables, build_report
from grainwise.quality.profiles import table_sizes
from grainwise.sources.tables import Tables

# The number of rows in each table of the sample delivery.
SAMPLE_ROW_COUNTS = {
    "retail_categories": 5,
    "retail_customers": 7,
    "retail_products": 8,
    "retail_orders": 8,
    "retail_order_items": 15,
    "ledger_accounts": 3,
    "ledger_merchants": 4,
    "ledger_transactions": 10,
    "clinic_patients": 6,
    "clinic_practitioners": 3,
    "clinic_appointments": 7,
    "clinic_appointment_events": 14,
}


def check_primary_keys(
    spark: SparkSession, root: str, only: str | None = None, enforce: bool = False
) -> DataFrame:
    """Report null or duplicate primary keys. `distinct_rows` is 1 for exact duplicates and higher for conflicts."""
    exact_duplicates, conflicts = find_duplicate_keys(
        {delivered.name: delivered.rows for delivered in iter_tables(spark, root, only)}
    )
    findings = [exact_duplicates.withColumn("distinct_rows", lit(1))]
    findings += [
        with_labels(count_versions(df, df.columns[0]), table_name=name)
        for name, df in conflicts.items()
    ]
    violations = build_report(
        spark, findings, "key_value bigint, row_count bigint, distinct_rows bigint"
    )
    if enforce:
        require_no_violations(violations, "primary keys are repeated or missing")
    return violations


def key_conflicts(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Where different rows share a key, the columns that they disagree on. Null counts as a value.

    A load refuses all such rows, so this is the list to settle with the source.
    """
    _, conflicts = find_duplicate_keys(
        {delivered.name: delivered.rows for delivered in iter_tables(spark, root, only)}
    )
    findings = [
        with_labels(find_conflicting_columns(df, df.columns[0]), table_name=name)
        for name, df in conflicts.items()
    ]
    return build_report(
        spark, findings, "key_value bigint, column_name string, value_count bigint"
    )


def check_required_columns(
    spark: SparkSession, root: str, only: str | None = None, enforce: bool = False
) -> DataFrame:
    """Count the nulls in every required column, including columns with none. Empty strings are not null."""
    findings = [
        delivered.label(count_nulls(delivered.rows, delivered.table.required))
        for delivered in iter_tables(spark, root, only)
    ]
    counts = build_report(spark, findings, "column_name string, null_count bigint")
    if enforce:
        require_no_violations(
            counts.filter(col("null_count") > 0), "required columns hold nulls"
        )
    return counts


def check_foreign_keys(
    spark: SparkSession, root: str, only: str | None = None, enforce: bool = False
) -> DataFrame:
    """Report rows whose foreign key matches no delivered parent. Nulls pass, and violations do not cascade."""
    findings = []
    for child, field in iter_foreign_keys(spark, root, only):
        parent = child.parent(field)
        child_keys = child.rows.select(child.table.key, field.name)
        findings.append(
            child.label(
                find_orphans(child_keys, field.name, parent.rows, parent.table.key),
                field,
            )
        )
    violations = build_report(
        spark,
        findings,
        "column_name string, row_key bigint, missing_id bigint, row_count bigint",
    )
    if enforce:
        require_no_violations(violations, "foreign keys name missing parents")
    return violations


def check_types(
    spark: SparkSession, root: str, only: str | None = None, enforce: bool = False
) -> DataFrame:
    """Report strings that do not parse as their declared date, time or number. Nulls pass; empty strings fail."""
    findings = [
        delivered.label(
            find_invalid_values(delivered.rows, field).select(
                delivered.table.key, col(field.name).cast("string")
            ),
            field,
        )
        for delivered in iter_tables(spark, root, only)
        for field in delivered.table.fields
        if field.holds or field.arrives_as
    ]
    violations = _count_findings(
        build_report(
            spark, findings, "column_name string, row_key bigint, raw_value string"
        )
    )
    if enforce:
        require_no_violations(violations, "values do not fit their types")
    return violations


def check_row_counts(
    spark: SparkSession,
    root: str,
    expected: Mapping[str, int] = SAMPLE_ROW_COUNTS,
    only: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Compare each table's row count with `expected`, which defaults to the sample delivery's counts."""
    comparison = compare_metrics(table_sizes(spark, root, only), expected)
    if enforce:
        require_match(comparison, "row counts")
    return comparison


def find_rule_violations(tables: Tables) -> DataFrame:
    """Report all violations in a dataset as `table_name`, `row_key`, `column_name`, `rule` and `row_count`.

    The rules are 'repeated_key', 'missing_value', 'orphan', and 'invalid_date' or 'invalid_time'.
    """
    return union_by_position(
        with_labels(findings, table_name=table.name)
        for table in tables.dataset.tables
        for findings in _find_table_violations(tables, table)
    ).toDF("table_name", "row_key", "column_name", "rule", "row_count")


def _find_table_violations(tables: Tables, table: Table) -> Iterator[DataFrame]:
    df, key = tables.delivered(table.name), table.key
    count_exprs = {(key, "repeated_key"): f"IF(count(`{key}`) > 1, count(*), 0)"}
    count_exprs |= {
        (name, "missing_value"): f"count_if(`{name}` IS NULL)"
        for name in table.required
    }
    for field in table.fields:
        if field.holds:
            is_invalid = f"`{field.name}` IS NOT NULL AND {parse_sql(field.name, field.holds)} IS NULL"
            count_exprs[field.name, f"invalid_{field.holds}"] = (
                f"count_if({is_invalid})"
            )
    stack_args = ", ".join(
        f"'{column}', '{rule}', {expr}" for (column, rule), expr in count_exprs.items()
    )
    yield df.groupBy(key).agg(
        F.expr(f"stack({len(count_exprs)}, {stack_args}) AS (name, rule, n)")
    ).filter("n > 0")

    for field in table.foreign_keys:
        parent = tables.dataset.table(field.parent)
        orphans = find_orphans(
            df.select(key, field.name),
            field.name,
            tables.delivered(parent.name),
            parent.key,
        )
        yield orphans.select(
            key, lit(field.name).alias("name"), lit("orphan").alias("rule"), "row_count"
        )


def _count_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*findings.columns).agg(count("*").alias("row_count"))
