"""Data quality gates: reconcile metrics against control totals and fail the job when a check does not pass."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from grainwise.errors import IntegrityError

MetricValue = int | str | Decimal

_MAX_EXAMPLES = 5


def with_ok_flag(report: DataFrame) -> DataFrame:
    """Add an `ok` column that is true when `actual` equals `expected`. A null on either side gives false, not null."""
    return report.withColumn(
        "ok", coalesce(col("actual") == col("expected"), lit(False))
    )


def compare_metrics(
    metrics: DataFrame, expected: Mapping[str, MetricValue]
) -> DataFrame:
    """Compare (name, value) rows with expected values. Returns the name column, actual, expected and ok."""
    name_col, value_col = metrics.columns
    value_type = metrics.schema[value_col].dataType
    scale = getattr(value_type, "scale", 0)
    expected_expr = lit(None)
    for metric, value in expected.items():
        decimal_value = Decimal(str(value))
        if decimal_value.normalize().as_tuple().exponent < -scale:
            raise ValueError(
                f"{metric} is measured to {scale} decimals and cannot equal {value}"
            )
        expected_expr = when(
            col(name_col) == metric, f"{decimal_value:.{scale}f}"
        ).otherwise(expected_expr)
    return with_ok_flag(
        metrics.select(
            name_col,
            col(value_col).alias("actual"),
            expected_expr.cast(value_type).alias("expected"),
        )
    )


def require_match(report: DataFrame, description: str = "control totals") -> None:
    """Raise IntegrityError listing every mismatch if any row of the comparison report is not ok."""
    mismatches = [
        f"{row[0]} is {row.actual}, expected {row.expected}"
        for row in report.filter("NOT ok").collect()
    ]
    if mismatches:
        raise IntegrityError(f"{description}: " + "; ".join(sorted(mismatches)))


def require_no_violations(
    violations: DataFrame, description: str = "violations"
) -> None:
    """Raise IntegrityError with a few example rows if `violations` is not empty."""
    if examples := violations.take(_MAX_EXAMPLES):
        raise IntegrityError(
            f"{description}, such as: "
            + "; ".join(str(row.asDict()) for row in examples)
        )


def resolve_expected_metrics(
    fallback: Mapping[str, MetricValue], **metrics: MetricValue | None
) -> Mapping[str, MetricValue]:
    """Return the metrics that are not None, or `fallback` if there are none. The two are never merged."""
    return {
        metric: value for metric, value in metrics.items() if value is not None
    } or fallback
