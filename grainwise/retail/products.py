"""Product sales and comparisons of billed and catalogue prices. These queries do not read the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from grainwise.datasets import RETAIL
from grainwise.functions.money import (
    MONEY_TYPE,
    line_amount,
    divide_money,
    total,
    sum_where,
)
from grainwise.operators.constraints import any_null
from grainwise.operators.joins import lookup, find_childless_parents
from grainwise.operators.ordering import Descending, top_n_per_group
from grainwise.operators.pairs import count_cooccurrences
from grainwise.sources.tables import Tables, open_dataset


def get_priced_lines(retail: Tables) -> DataFrame:
    """Return the order lines with a non-null product id, quantity and billed price."""
    return retail.rows(
        "order_items", where=~any_null(["product_id", "quantity", "unit_price"])
    )


def aggregate_sales_by_product(retail: Tables) -> DataFrame:
    """Sum `units` and `revenue` by product id over the priced lines."""
    lines_by_product = get_priced_lines(retail).groupBy("product_id")
    return lines_by_product.agg(
        F.sum("quantity").alias("units"), total(line_amount()).alias("revenue")
    )


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """Return the products whose `is_active` flag is exactly 1."""
    return (
        open_dataset(spark, root, RETAIL)
        .rows("products", where=col("is_active") == 1)
        .drop("is_active")
    )


def products_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Return the products, active or not, that no order line references."""
    retail = open_dataset(spark, root, RETAIL)
    return find_childless_parents(
        retail.rows("products"), retail.delivered("order_items"), "product_id"
    )


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Compute units sold and billed revenue per product, both net of returns."""
    return aggregate_sales_by_product(open_dataset(spark, root, RETAIL))


def average_billed_price(spark: SparkSession, root: str) -> DataFrame:
    """Compute the quantity-weighted average billed price per product, rounding only after aggregation."""
    return product_sales(spark, root).withColumn(
        "average_price", divide_money(col("revenue"), col("units"))
    )


def price_variance(spark: SparkSession, root: str) -> DataFrame:
    """Compare the billed and catalogue price of each line; `revenue_gap` is negative for a discount."""
    retail = open_dataset(spark, root, RETAIL)
    lines = (
        retail.rows("order_items")
        .drop("order_id")
        .withColumnRenamed("unit_price", "billed")
    )
    catalogue = retail.rows("products").select(
        "product_id", col("unit_price").alias("catalogue")
    )
    revenue_gap = col("quantity") * (col("billed") - col("catalogue"))
    return lookup(
        lines, catalogue, "product_id", probe=retail.delivered("order_items")
    ).select(
        "order_item_id",
        "billed",
        "catalogue",
        revenue_gap.cast(MONEY_TYPE).alias("revenue_gap"),
    )


def catalogue_revenue_error(spark: SparkSession, root: str) -> DataFrame:
    """Compute the revenue error per category from using catalogue prices or excluding inactive products."""
    retail = open_dataset(spark, root, RETAIL)
    sales_by_price = (
        get_priced_lines(retail)
        .groupBy("product_id", col("unit_price").alias("billed"))
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    catalogue = retail.rows("products", where=col("unit_price").isNotNull()).drop(
        "product_name"
    )
    billed_amount = line_amount("units", "billed")
    catalogue_amount = line_amount("units", "unit_price")
    off_catalogue_lines = when(
        col("billed") != col("unit_price"), col("lines")
    ).otherwise(0)
    return (
        lookup(
            sales_by_price,
            catalogue,
            "product_id",
            probe=retail.delivered("order_items"),
        )
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(off_catalogue_lines).alias("off_catalogue_lines"),
            total(billed_amount).alias("billed_revenue"),
            total(catalogue_amount).alias("catalogue_revenue"),
            (total(billed_amount) - total(catalogue_amount)).alias("revenue_gap"),
            sum_where(billed_amount, col("is_active") == 0).alias("inactive_revenue"),
        )
    )


def top_products_per_category(
    spark: SparkSession, root: str, places: int = 3
) -> DataFrame:
    """Return the top `places` products per category by billed revenue, breaking ties by lowest product id."""
    retail = open_dataset(spark, root, RETAIL)
    sales = aggregate_sales_by_product(retail).join(
        retail.rows("products"), "product_id"
    )
    top_products = top_n_per_group(
        sales, "category_id", [Descending("revenue"), "product_id"], places
    )
    return top_products.join(retail.rows("categories"), "category_id").select(
        "category_id",
        "category_name",
        "position",
        "product_id",
        "product_name",
        "revenue",
    )


def products_bought_together(
    spark: SparkSession, root: str, min_orders: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with each product's order count."""
    lines = open_dataset(spark, root, RETAIL).delivered("order_items")
    pairs = count_cooccurrences(lines, "order_id", "product_id", min_orders)
    return pairs.toDF("product_a", "product_b", "order_count", "orders_a", "orders_b")
