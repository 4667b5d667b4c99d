"""Aggregate metrics over signed ledger amounts.

Negative amounts are debits and positive amounts are credits, regardless of transaction type, so a
plain sum gives the net rather than the volume. Only completed transactions are settled. Exact
duplicate rows are counted once, and a sum over no values is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from grainwise.datasets.ledger import LEDGER, SETTLED_STATUS
from grainwise.functions.money import (
    MONEY_TYPE,
    signed_amount_aggregates,
    total,
    sum_where,
)
from grainwise.operators.gates import with_ok_flag
from grainwise.operators.reshape import unpivot_measures
from grainwise.sources.tables import open_dataset


def is_settled() -> Column:
    """Return a predicate for settled transactions. The status match is sensitive to case and whitespace."""
    return col("status") == SETTLED_STATUS


def signed_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Return the `signed_amounts` view: net, credits, debits and volume of completed transactions."""
    return open_dataset(spark, root, LEDGER).view("signed_amounts")


def net_by_status_scope(
    spark: SparkSession, root: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the settled net, the overall net and their difference, optionally grouped by the `by` columns."""
    amount = col("amount")
    net_totals_df = (
        open_dataset(spark, root, LEDGER)
        .rows("transactions")
        .groupBy(*by)
        .agg(
            sum_where(amount, is_settled()).alias("settled_net"),
            total(amount).alias("overall_net"),
        )
    )
    return net_totals_df.withColumn("gap", col("overall_net") - col("settled_net"))


def net_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Return the exact net per status, to break down the difference between the overall and settled nets."""
    transactions_df = open_dataset(spark, root, LEDGER).rows("transactions")
    return transactions_df.groupBy("status").agg(
        count("*").alias("transaction_count"), total("amount").alias("net")
    )


def flows_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate completed credits and debits by transaction type. Refunds appear on the side opposite their type."""
    settled_df = open_dataset(spark, root, LEDGER).rows(
        "transactions", where=is_settled()
    )
    return settled_df.groupBy("transaction_type").agg(*signed_amount_aggregates())


def copy_distortion(spark: SparkSession, root: str) -> DataFrame:
    """Compare completed transaction metrics before (`actual`) and after (`expected`) deduplication."""
    ledger = open_dataset(spark, root, LEDGER)
    raw_totals_df = (
        ledger.delivered("transactions")
        .filter(is_settled())
        .agg(*signed_amount_aggregates())
    )
    deduped_totals_df = ledger.rows("transactions", where=is_settled()).agg(
        *signed_amount_aggregates()
    )
    actual_df = unpivot_measures(raw_totals_df, MONEY_TYPE, value="actual")
    return with_ok_flag(
        actual_df.join(
            unpivot_measures(deduped_totals_df, MONEY_TYPE, value="expected"), "metric"
        )
    )
