"""Load jobs for the retail dataset, with pre-load and post-load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from grainwise.datasets.retail import ORDERS, RETAIL
from grainwise.functions.money import MONEY_TYPE, line_amount
from grainwise.operators.gates import (
    MetricValue,
    compare_metrics,
    resolve_expected_metrics,
    require_match,
)
from grainwise.operators.joins import find_childless_parents
from grainwise.operators.reshape import unpivot_measures, union_by_position
from grainwise.plans.append import append_validated
from grainwise.plans.archive import build_data_dictionary, publish_tables
from grainwise.plans.load import control_line, load_dataset
from grainwise.plans.preview import preview_rejections
from grainwise.sources.store import Store
from grainwise.sources.tables import open_dataset

# The control totals of the sample delivery.
SAMPLE_TOTALS = {"joined_rows": 15, "revenue": "6326.40", "customers_without_orders": 1}


def load_retail(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Load and publish the retail tables and views, quarantining invalid rows, and return the control totals."""
    return control_line(load_dataset(spark, root, RETAIL, warehouse))


def rejected_retail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return every row that a retail load would reject, with the reason and its cascade depth from the root cause."""
    return preview_rejections(spark, root, RETAIL)


def append_orders(store: Store, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate and append a batch of orders. Return each order's `outcome` and whether it is now `stored`."""
    outcomes = append_validated(store, ORDERS, batch, {"customers": customers}).select(
        "order_id", "outcome"
    )
    stored_orders = (
        store.current().read(ORDERS.name).select("order_id", lit(True).alias("stored"))
    )
    report = outcomes.replace("orphan", "unknown_customer", "outcome").join(
        stored_orders, "order_id", "left"
    )
    return report.fillna(False, "stored")


def archive_retail(
    spark: SparkSession, root: str, target: str | None = None, for_lookups: bool = False
) -> DataFrame:
    """Store the retail tables and their documentation without validation, and return the data dictionary."""
    retail = open_dataset(spark, root, RETAIL)
    store = Store(spark, target)
    publish_tables(
        store,
        {table: retail.delivered(table.name) for table in RETAIL.tables},
        for_lookups,
    )
    return build_data_dictionary(store.current()).withColumn(
        "table_name", concat(lit(f"{RETAIL.name}_"), "table_name")
    )


def check_retail_totals(
    spark: SparkSession,
    root: str,
    joined_rows: MetricValue | None = None,
    revenue: MetricValue | None = None,
    customers_without_orders: MetricValue | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Compare a delivery with its control totals; `enforce` raises on a mismatch.

    Only the given totals are compared. If none are given, the sample delivery's totals are used.
    """
    expected = resolve_expected_metrics(
        SAMPLE_TOTALS,
        joined_rows=joined_rows,
        revenue=revenue,
        customers_without_orders=customers_without_orders,
    )
    retail = open_dataset(spark, root, RETAIL)
    orders = retail.delivered("orders")
    line_metrics = (
        retail.rows("order_items")
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
        .join(
            retail.rows("orders").select("order_id", lit(True).alias("found")),
            "order_id",
            "left",
        )
        .selectExpr(
            "coalesce(sum(lines) FILTER (WHERE found), 0) AS joined_rows",
            "sum(amount) AS revenue",
        )
    )
    customer_metrics = find_childless_parents(
        retail.rows("customers"), orders, "customer_id"
    ).agg(count("*").alias("customers_without_orders"))
    actual_df = union_by_position(
        unpivot_measures(metrics, MONEY_TYPE)
        for metrics in (line_metrics, customer_metrics)
    )
    report = compare_metrics(actual_df.filter(col("metric").isin(*expected)), expected)
    if enforce:
        require_match(report, "retail totals")
    return report
