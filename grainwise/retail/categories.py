"""The category hierarchy, which may have any depth, missing parents and loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, posexplode, reverse, when

from grainwise.datasets import RETAIL
from grainwise.functions.money import total, sum_where
from grainwise.operators.hierarchy import ROOTED, resolve_ancestry
from grainwise.operators.joins import join_parent
from grainwise.retail.products import aggregate_sales_by_product
from grainwise.sources.tables import open_dataset


def categories_with_parent(spark: SparkSession, root: str) -> DataFrame:
    """Return each category with the name of its direct parent. Root categories are included."""
    categories = open_dataset(spark, root, RETAIL).rows("categories")
    joined_df = join_parent(
        categories,
        "category_id",
        "parent_category_id",
        {"category_name": "parent_name"},
    )
    return joined_df.withColumn("is_root", col("parent_category_id").isNull())


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Return each category's root, depth and path from the root; null if its ancestry is broken or cyclic."""
    ancestry = resolve_ancestry(
        open_dataset(spark, root, RETAIL).rows("categories"),
        "category_id",
        "parent_category_id",
    )
    path = when(col("state") == ROOTED, reverse("chain"))
    return ancestry.select(
        "category_id",
        "state",
        path[0].alias("root_id"),
        (array_size(path) - 1).alias("depth"),
        path.alias("path"),
    )


def category_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Return each category's direct revenue and its subtree total. Each member of a cycle is counted once."""
    retail = open_dataset(spark, root, RETAIL)
    direct_revenue = (
        aggregate_sales_by_product(retail)
        .join(retail.rows("products"), "product_id")
        .groupBy("category_id")
        .agg(total("revenue").alias("revenue"))
    )
    return (
        resolve_ancestry(retail.rows("categories"), "category_id", "parent_category_id")
        .join(direct_revenue, "category_id", "left")
        .select(posexplode("chain").alias("steps_up", "category_id"), "revenue")
        .groupBy("category_id")
        .agg(
            count("*").alias("subtree_size"),
            sum_where(col("revenue"), col("steps_up") == 0).alias("own_revenue"),
            total("revenue").alias("total_revenue"),
        )
    )
