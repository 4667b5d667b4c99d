"""Revenue at line, order and customer grain.

Revenue is quantity times the price billed on the line, never the catalogue price. All order statuses
are included, as are inactive products and negative quantities. Identical rows are deduplicated. A sum
over no values is null, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from grainwise.datasets import RETAIL
from grainwise.functions.money import (
    MONEY_TYPE,
    line_amount,
    divide_money,
    total,
    sum_where,
)
from grainwise.operators.joins import lookup
from grainwise.operators.ordering import Descending, page
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.operators.spread import estimate_partition_count, repartition_by_keys
from grainwise.session import materialize_with_aggregate
from grainwise.sources.tables import Tables, open_dataset


def get_orders_with_totals(retail: Tables, *columns: str) -> DataFrame:
    """Return each order's id and `columns`, plus `line_count` and `revenue` (both null if it has no lines).

    Lines are aggregated before the join to avoid fan-out, so the result has one row per order.
    """
    totals = (
        retail.rows("order_items", where=col("order_id").isNotNull(), by=["order_id"])
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), total(line_amount()).alias("revenue"))
    )
    return retail.rows("orders", columns=columns).join(totals, "order_id", "left")


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Compute the exact billed amount of each order line."""
    lines = open_dataset(spark, root, RETAIL).rows("order_items")
    return lines.select(
        "order_item_id",
        "quantity",
        "unit_price",
        line_amount().cast(MONEY_TYPE).alias("line_amount"),
    )


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Compute the total line count and billed revenue, including orphaned lines with no matching order."""
    lines = open_dataset(spark, root, RETAIL).rows("order_items")
    return lines.agg(
        F.count("*").alias("line_count"), total(line_amount()).alias("revenue")
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return the `order_totals` view: the line count and billed total of each order that has lines."""
    return open_dataset(spark, root, RETAIL).view("order_totals")


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Return the `customer_revenue` view: the billed revenue of each customer with purchases.

    Orders with a null customer id are grouped into one row, and ids are not validated against the customers table.
    """
    return open_dataset(spark, root, RETAIL).view("customer_revenue")


def order_shares(spark: SparkSession, root: str) -> DataFrame:
    """Compute each order's share of its customer's revenue by joining the two revenue views."""
    retail = open_dataset(spark, root, RETAIL)
    orders = lookup(
        retail.view("order_totals"),
        retail.view("customer_revenue"),
        "customer_id",
        probe=retail.delivered("orders"),
    )
    share = try_divide(col("order_total").cast("double"), col("revenue").cast("double"))
    return orders.select(
        "order_id", "customer_id", "order_total", "revenue", share.alias("share")
    )


def revenue_of_every_customer(
    spark: SparkSession, root: str, fill: int | None = None
) -> DataFrame:
    """Compute order count and revenue for all customers. Revenue is null, or `fill`, for those with no purchases."""
    retail = open_dataset(spark, root, RETAIL)
    customer_totals = (
        get_orders_with_totals(retail, "customer_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"), total("revenue").alias("revenue"))
    )
    customers = retail.rows("customers").select("customer_id", "customer_name")
    all_customers = customers.join(customer_totals, "customer_id", "left").fillna(
        0, "order_count"
    )
    return all_customers if fill is None else all_customers.fillna(fill, "revenue")


def above_average_customers(spark: SparkSession, root: str) -> DataFrame:
    """Return buyers whose revenue exceeds the exact mean of all buyers, with that mean rounded to the cent."""
    sum_and_count = struct(total("revenue").cast("string"), F.count("*"))
    buyers, (revenue, count) = materialize_with_aggregate(
        customer_revenue(spark, root).dropna(), sum_and_count
    )
    revenue_sum = lit(revenue).cast(MONEY_TYPE)
    buyer_count = lit(count).cast("bigint")
    above_average = buyers.filter(col("revenue") * buyer_count > revenue_sum)
    return above_average.withColumn(
        "mean_revenue", divide_money(revenue_sum, buyer_count)
    )


def revenue_ranking_page(
    spark: SparkSession, root: str, offset: int = 40, limit: int = 20
) -> DataFrame:
    """Return one page of buyers ranked by revenue, breaking ties by id so that pages never overlap."""
    return page(
        customer_revenue(spark, root).dropna(),
        [Descending("revenue"), "customer_id"],
        limit,
        offset,
    )


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile total revenue with the revenue left after each join, showing what the views lose to orphaned rows."""
    retail = open_dataset(spark, root, RETAIL)
    # Pre-aggregate lines by order and by product, so only the totals are joined to the parent tables.
    totals_by_key = (
        retail.rows("order_items")
        .withColumn("amount", line_amount())
        .unpivot("amount", ["order_id", "product_id"], "link", "id")
        .groupBy("link", "id")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    customers = retail.rows("customers").select("customer_id", lit(True).alias("known"))
    orders = lookup(
        retail.rows("orders").select("order_id", "customer_id"),
        customers,
        "customer_id",
        "left",
        probe=retail.delivered("orders"),
        partitions=estimate_partition_count(retail.delivered("orders")),
    )
    parent_keys = union_by_position(
        [
            with_labels(
                orders.select("order_id", col("known").isNotNull()), link="order_id"
            ),
            with_labels(
                retail.rows("products").select("product_id", lit(False)),
                link="product_id",
            ),
        ]
    ).toDF("link", "id", "has_customer")
    num_partitions = estimate_partition_count(retail.delivered("order_items"))
    totals_by_key, parent_keys = (
        repartition_by_keys(df, ["id", "link"], num_partitions)
        for df in (totals_by_key, parent_keys)
    )

    is_order_key = col("link") == "order_id"
    has_parent = col("has_customer").isNotNull()
    scope_conditions = {
        "all_lines": is_order_key,
        "with_order": is_order_key & has_parent,
        "with_customer": col("has_customer"),
        "with_product": ~is_order_key & has_parent,
    }
    scope_totals = totals_by_key.join(parent_keys, ["id", "link"], "left").agg(
        *(
            struct(
                coalesce(F.sum(when(condition, col("lines"))), lit(0)).alias(
                    "line_count"
                ),
                sum_where(col("amount"), condition).alias("revenue"),
            ).alias(scope)
            for scope, condition in scope_conditions.items()
        )
    )
    lost_revenue = zeroifnull("whole.revenue") - zeroifnull("part.revenue")
    return scope_totals.unpivot(
        col("all_lines").alias("whole"), list(scope_conditions), "scope", "part"
    ).select(
        "scope",
        "part.*",
        lost_revenue.cast(MONEY_TYPE).alias("lost_revenue"),
        (col("part") == col("whole")).alias("ok"),
    )
