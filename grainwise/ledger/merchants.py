"""Transactions by merchant. Many transactions have no merchant, so all joins here are left joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from grainwise.datasets import LEDGER
from grainwise.functions.money import signed_amount_aggregates, total
from grainwise.functions.temporal import parse_date, period_start
from grainwise.ledger.readings import is_settled
from grainwise.operators.joins import lookup
from grainwise.sources.tables import Tables, open_dataset


def _join_merchants(df: DataFrame, ledger: Tables) -> DataFrame:
    """Left join merchant columns and add a `link` status: 'none' (null id), 'unknown' (unmatched id) or 'found'."""
    merchants_df = ledger.rows("merchants").withColumn("link", lit("found"))
    joined_df = lookup(
        df, merchants_df, "merchant_id", "left", probe=ledger.delivered("transactions")
    )
    unmatched_status = when(col("merchant_id").isNull(), "none").otherwise("unknown")
    return joined_df.withColumn("link", coalesce("link", unmatched_status))


def transactions_with_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every transaction row with its merchant's name and category, where available."""
    ledger = open_dataset(spark, root, LEDGER)
    transaction_columns = [
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "status",
    ]
    joined_df = _join_merchants(
        ledger.delivered("transactions").select(*transaction_columns), ledger
    )
    return joined_df.select(*transaction_columns, "merchant_name", "category", "link")


def merchant_category_flows(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate monthly inflows and outflows by merchant category. Invalid dates are grouped under a null month."""
    ledger = open_dataset(spark, root, LEDGER)
    merchant_totals_df = (
        ledger.rows("transactions", where=is_settled())
        .groupBy(
            "merchant_id",
            period_start(parse_date("transaction_date"), "month").alias("month"),
        )
        .agg(count("*").alias("transaction_count"), *signed_amount_aggregates())
    )
    sum_exprs = [F.sum(name).alias(name) for name in merchant_totals_df.columns[2:]]
    return (
        _join_merchants(merchant_totals_df, ledger)
        .groupBy("month", "link", "category")
        .agg(*sum_exprs)
    )


def merchant_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Return the sum and maximum of absolute completed transaction amounts for each merchant id."""
    abs_amount = F.abs("amount")
    return (
        open_dataset(spark, root, LEDGER)
        .rows("transactions", where=is_settled() & col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            total(abs_amount).alias("volume"),
            F.max(abs_amount).alias("largest_movement"),
        )
    )
