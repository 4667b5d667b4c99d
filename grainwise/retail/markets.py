"""Orders and revenue by period, market and cohort. Each measure is aggregated at its own grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from grainwise.datasets import RETAIL
from grainwise.functions.money import total
from grainwise.functions.temporal import PERIODS, month_index, parse_date, period_start
from grainwise.operators.quantiles import approximate_quantiles
from grainwise.retail.revenue import get_orders_with_totals
from grainwise.sources.tables import open_dataset

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def orders_by_status_and_channel(spark: SparkSession, root: str) -> DataFrame:
    """Count orders by status and channel, without normalizing either value."""
    orders = open_dataset(spark, root, RETAIL).rows("orders")
    return orders.groupBy("status", "channel").agg(count("*").alias("order_count"))


def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate order count and revenue by day, week, month, quarter and year.

    Orders without a valid date go into a bucket with a null start, so every unit has the same totals.
    """
    daily_totals = (
        get_orders_with_totals(open_dataset(spark, root, RETAIL), "order_date")
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), total("revenue").alias("revenue"))
        .withColumn("date", parse_date("order_date"))
    )
    return (
        daily_totals.withColumns(
            {period: period_start(col("date"), period) for period in PERIODS}
        )
        .unpivot(["order_count", "revenue"], list(PERIODS), "unit", "bucket_start")
        .groupBy("unit", "bucket_start")
        .agg(
            F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
        )
    )


def revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate customer, order and line counts and revenue by country, channel and status.

    All orders are included; the country is null when the customer id is null or unmatched.
    """
    retail = open_dataset(spark, root, RETAIL)
    customer_totals = (
        get_orders_with_totals(retail, "customer_id", "channel", "status")
        .groupBy("customer_id", "channel", "status")
        .agg(
            count("*").alias("orders"),
            F.sum("line_count").alias("lines"),
            total("revenue").alias("revenue"),
        )
    )
    return (
        customer_totals.join(retail.rows("customers"), "customer_id", "left")
        .groupBy("country", "channel", "status")
        .agg(
            count("customer_id").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            zeroifnull(F.sum("lines")).alias("line_count"),
            total("revenue").alias("revenue"),
        )
    )


def signup_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by monthly sign-up cohort and calendar months since sign-up.

    Customers and orders without a valid date are excluded. Orders placed before the sign-up month have a
    negative offset.
    """
    retail = open_dataset(spark, root, RETAIL)
    customer_cohorts = (
        retail.rows("customers")
        .select(
            "customer_id",
            period_start(parse_date("signup_date"), "month").alias("cohort_month"),
        )
        .dropna()
    )
    monthly_totals = (
        get_orders_with_totals(retail, "customer_id", "order_date")
        .groupBy(
            "customer_id",
            period_start(parse_date("order_date"), "month").alias("order_month"),
        )
        .agg(count("*").alias("orders"), total("revenue").alias("revenue"))
        .dropna(subset="order_month")
    )
    month_offset = month_index(col("order_month")) - month_index(col("cohort_month"))
    cohort_activity = (
        monthly_totals.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            count("*").alias("buyer_count"),
            F.sum("orders").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "buyer_count",
        "order_count",
        "revenue",
    )


def order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of order totals per channel.

    Each task builds a quantile sketch of its own partition, so no channel is sorted in a single task.
    Every quantile is an actual order total, not an interpolated value.
    """
    orders = get_orders_with_totals(
        open_dataset(spark, root, RETAIL), "channel"
    ).filter(col("revenue").isNotNull())
    return approximate_quantiles(
        orders, "channel", "revenue", QUANTILES
    ).withColumnRenamed("count", "order_count")
