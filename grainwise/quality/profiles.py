"""Profile the tables of a delivery: row counts, keys, code values, nulls and monetary totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from grainwise.errors import DeclarationError
from grainwise.functions.money import MONEY_TYPE
from grainwise.model import Measure
from grainwise.operators.constraints import any_null
from grainwise.operators.reshape import unpivot_measures
from grainwise.quality.delivery import DeliveredTable, iter_tables, build_report

# Tables checked by `missing_details`, mapped to the column that holds the person's name.
PERSON_NAME_COLUMNS = {
    "clinic_patients": "patient_name",
    "retail_customers": "customer_name",
}


def read_table(
    spark: SparkSession, root: str, name: str = "retail_orders"
) -> DataFrame:
    """Read a table by its full name, as delivered and with its declared column types."""
    for delivered in iter_tables(spark, root):
        if delivered.name == name:
            return delivered.rows
    raise DeclarationError(f"there is no table {name!r}")


def table_sizes(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Return the row count of each table, including duplicates."""
    findings = [
        delivered.label(delivered.rows.agg(count("*")))
        for delivered in iter_tables(spark, root, only)
    ]
    return build_report(spark, findings, "row_count bigint")


def highest_keys(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Return each table's maximum primary key and the next key to assign. Gaps are not reused."""
    findings = [
        delivered.label(delivered.rows.agg(F.max(delivered.table.key)))
        for delivered in iter_tables(spark, root, only)
    ]
    return build_report(spark, findings, "max_key bigint").withColumn(
        "next_key", zeroifnull("max_key") + 1
    )


def optional_column_fill(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Return the non-null count of each optional column alongside the table's row count."""
    findings = []
    for delivered in iter_tables(spark, root, only):
        if optional_columns := delivered.table.optional:
            counts = delivered.rows.agg(
                count("*").alias("row_count"),
                *(count(name).alias(name) for name in optional_columns),
            )
            per_column = counts.unpivot("row_count", optional_columns, "name", "filled")
            findings.append(
                delivered.label(per_column.select("name", "row_count", "filled"))
            )
    return build_report(
        spark, findings, "column_name string, row_count bigint, filled_count bigint"
    )


def code_values(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Return value counts for each column with documented codes, flagging whether each value is documented."""
    findings = []
    for delivered in iter_tables(spark, root, only):
        if coded_fields := [field for field in delivered.table.fields if field.codes]:
            # All coded columns of a table share one scan.
            entries = [
                struct(
                    lit(field.name).alias("column_name"),
                    col(field.name).cast("string").alias("code"),
                    coalesce(
                        col(field.name).cast("string").isin(*field.codes), lit(False)
                    ).alias("documented"),
                )
                for field in coded_fields
            ]
            combinations = delivered.rows.groupBy(
                *(field.name for field in coded_fields)
            ).count()
            findings.append(
                delivered.label(combinations.select(inline(array(*entries)), "count"))
            )
    counts = build_report(
        spark,
        findings,
        "column_name string, code string, documented boolean, count bigint",
    )
    return counts.groupBy("table_name", "column_name", "code").agg(
        F.sum("count").alias("row_count"), bool_and("documented").alias("documented")
    )


def missing_details(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """List patients and customers to follow up, with one row for each optional column that is null."""
    findings = []
    for delivered in iter_tables(spark, root, only):
        if delivered.name in PERSON_NAME_COLUMNS:
            optional_columns = delivered.table.optional
            null_columns = array_compact(
                array(*(when(col(name).isNull(), name) for name in optional_columns))
            )
            incomplete_df = delivered.rows.filter(any_null(optional_columns))
            findings.append(
                delivered.label(
                    incomplete_df.select(
                        explode(null_columns),
                        delivered.table.key,
                        PERSON_NAME_COLUMNS[delivered.name],
                    )
                )
            )
    return build_report(
        spark, findings, "column_name string, row_key bigint, person_name string"
    )


def delivery_report(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Report each table's distinct rows, duplicates, optional-column nulls and monetary totals. No rows are rejected."""
    findings = [
        delivered.label(
            unpivot_measures(_compute_profile_metrics(delivered), MONEY_TYPE)
        )
        for delivered in iter_tables(spark, root, only)
    ]
    return build_report(spark, findings, f"metric string, value {MONEY_TYPE}")


def _compute_profile_metrics(delivered: DeliveredTable) -> DataFrame:
    table = delivered.table
    return delivered.source.counted(table.name).selectExpr(
        "count(*) AS rows",
        "coalesce(sum(copies - 1), 0) AS repeats",
        *(f"count(*) - count(`{name}`) AS null_{name}" for name in table.optional),
        *(
            f"sum({control.argument}) AS `{control.name}`"
            for control in delivered.source.dataset.controls
            if control.table == table.name and control.measure == Measure.SUM
        ),
    )
