"""Queries on orders and order lines, including join fan-out and natural key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from grainwise.datasets.retail import ORDER_ITEMS, ORDERS, RETAIL
from grainwise.datasets.views import build_typed_view
from grainwise.functions.money import MONEY_TYPE, line_amount, total
from grainwise.operators.constraints import any_null, find_key_violations
from grainwise.operators.gates import require_no_violations
from grainwise.operators.joins import lookup
from grainwise.operators.skew import HotKeyDetector
from grainwise.plans.screening import (
    build_empty_quarantine,
    build_not_null_rules,
    get_quarantine_name,
    refuse,
)
from grainwise.session import JobPool
from grainwise.sources.conform import conform_to_schema
from grainwise.sources.store import Store, StoredTable
from grainwise.sources.tables import Tables, open_dataset

NATURAL_KEY = ("order_id", "product_id")


def orders_typed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return orders with `order_date` parsed as a date. Invalid values become null, or raise if `strict` is set."""
    return open_dataset(spark, root, RETAIL).view(build_typed_view(ORDERS, strict))


def order_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Return the `fanout` view, which shows how joining orders to their lines inflates the order count."""
    return open_dataset(spark, root, RETAIL).view("fanout")


def join_order_line_dimensions(lines: DataFrame, retail: Tables) -> DataFrame:
    """Inner join order lines to their order, customer, product and category.

    Orders and products are denormalized first, so the lines go through two joins instead of four.
    """
    orders = lookup(
        retail.rows("orders", columns=["customer_id", "order_date", "status"]),
        retail.rows("customers").select("customer_id", "customer_name"),
        "customer_id",
        probe=retail.delivered("orders"),
    )
    products = lookup(
        retail.rows("products")
        .drop("is_active")
        .withColumnRenamed("unit_price", "catalogue_price"),
        retail.rows("categories").select("category_id", "category_name"),
        "category_id",
    )
    hot_key_detector = HotKeyDetector(
        retail.delivered("order_items"), "product_id", "order_id"
    )
    for dimension_df, join_key in ((products, "product_id"), (orders, "order_id")):
        lines = lookup(lines, dimension_df, join_key, probe=hot_key_detector)
    return lines


def wide_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return one denormalized row for each line whose order, customer, product and category all exist."""
    retail = open_dataset(spark, root, RETAIL)
    lines = retail.rows("order_items").withColumnRenamed("unit_price", "billed_price")
    return join_order_line_dimensions(lines, retail).select(
        *(
            "order_item_id",
            "order_id",
            "order_date",
            "status",
            "customer_id",
            "customer_name",
        ),
        *(
            "product_id",
            "product_name",
            "category_name",
            "quantity",
            "billed_price",
            "catalogue_price",
        ),
        line_amount(price="billed_price").cast(MONEY_TYPE).alias("line_amount"),
    )


def check_natural_key(
    spark: SparkSession, root: str, enforce: bool = False
) -> DataFrame:
    """Return the (order_id, product_id) pairs that violate the natural key of the order lines.

    A pair is a violation if it appears on multiple distinct lines or contains a null. With `enforce`, any
    violation raises an error.
    """
    lines = open_dataset(spark, root, RETAIL).rows("order_items", by=NATURAL_KEY)
    violations = find_key_violations(
        lines, NATURAL_KEY, F.min("order_item_id").alias("first_order_item_id")
    )
    if enforce:
        require_no_violations(violations, "order and product do not identify a line")
    return violations.withColumnRenamed("row_count", "line_count")


def merge_order_lines(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Aggregate order lines to one row per natural key, preserving revenue, and write the result to the store.

    A merged line has a `unit_price` only if its source lines have a single distinct price. Lines with a
    null `order_id` or `product_id` are quarantined.
    """
    retail = open_dataset(spark, root, RETAIL)
    store = Store(spark, target)
    release = store.current()
    has_null_key = any_null(NATURAL_KEY)
    merged_df = (
        retail.rows("order_items", where=~has_null_key)
        .groupBy(*NATURAL_KEY)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            when(F.min("unit_price") == F.max("unit_price"), F.min("unit_price")).alias(
                "unit_price"
            ),
            total(line_amount()).alias("amount"),
        )
    )
    rejected_df = refuse(
        conform_to_schema(retail.rows("order_items", where=has_null_key), ORDER_ITEMS),
        build_not_null_rules(NATURAL_KEY),
    )
    with JobPool(spark, 2) as pool:
        merged_future = pool.submit(store.write, "order_products", merged_df)
        rejected_future = pool.submit(
            store.write, get_quarantine_name(ORDER_ITEMS), rejected_df
        )
    tables = {
        "order_products": StoredTable(
            merged_df.schema, "One product in one order.", (merged_future.result(),)
        ),
        get_quarantine_name(ORDER_ITEMS): build_empty_quarantine(ORDER_ITEMS).adding(
            [rejected_future.result()]
        ),
    }
    return release.update_with(tables).read("order_products")
