"""Account balances computed from completed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from grainwise.datasets import LEDGER
from grainwise.functions.money import MONEY_TYPE, signed_amount_aggregates
from grainwise.functions.temporal import parse_date
from grainwise.ledger.readings import is_settled
from grainwise.operators.constraints import any_null
from grainwise.operators.numbering import with_running_totals
from grainwise.sources.tables import open_dataset


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Return credits, debits, net and volume for every account, including those with no activity.

    Accounts are deduplicated before the join, so duplicate account rows cannot cause fan-out.
    """
    ledger = open_dataset(spark, root, LEDGER)
    activity_df = (
        ledger.rows("transactions", where=is_settled())
        .groupBy("account_id")
        .agg(count("*").alias("transaction_count"), *signed_amount_aggregates())
    )
    accounts_df = ledger.delivered("accounts").select("account_id").distinct()
    return accounts_df.join(activity_df, "account_id", "left").fillna(
        0, "transaction_count"
    )


def account_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Return each completed transaction with the account's running balance after it.

    Balances accumulate by date and then by id, so late-arriving transactions are applied in date order.
    Transactions with a null account, a null amount or a missing or invalid date are excluded.
    """
    ledger = open_dataset(spark, root, LEDGER)
    is_eligible = is_settled() & ~any_null(["account_id", "amount"])
    transactions_df = (
        ledger.rows(
            "transactions",
            where=is_eligible,
            columns=["account_id", "transaction_date", "amount"],
        )
        .withColumn("transaction_date", parse_date("transaction_date"))
        .dropna(subset="transaction_date")
    )
    balances_df = with_running_totals(
        transactions_df,
        {"balance": col("amount")},
        by=["account_id"],
        order=["transaction_date", "transaction_id"],
        probe=ledger.delivered("transactions").filter(is_settled()),
    )
    return balances_df.withColumn("balance", col("balance").cast(MONEY_TYPE))
