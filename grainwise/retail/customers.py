"""Customer listing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainwise.datasets.retail import CUSTOMERS, RETAIL
from grainwise.datasets.views import build_typed_view
from grainwise.operators.joins import find_childless_parents
from grainwise.operators.numbering import with_row_number
from grainwise.operators.ordering import build_sort_order
from grainwise.sources.tables import open_dataset


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Return customers who have never placed an order of any status."""
    retail = open_dataset(spark, root, RETAIL)
    return find_childless_parents(
        retail.rows("customers"), retail.delivered("orders"), "customer_id"
    )


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Number customers by name in binary sort order: uppercase, lowercase, accented characters, then nulls."""
    customers = (
        open_dataset(spark, root, RETAIL)
        .rows("customers")
        .select("customer_id", "customer_name")
    )
    return with_row_number(
        customers, build_sort_order(customers, ["customer_name", "customer_id"])
    )


def customers_typed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return customers with `signup_date` parsed as a date. Invalid values become null, or raise with `strict`."""
    return open_dataset(spark, root, RETAIL).view(build_typed_view(CUSTOMERS, strict))
