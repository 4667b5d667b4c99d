"""Reconcile the change in the ledger's net between two deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, struct, when, zeroifnull

from grainwise.functions.money import MONEY_TYPE
from grainwise.ledger.readings import is_settled
from grainwise.plans.changes import load_current_and_candidate


def roll_forward(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each account's old net, changes and new net from two validated transaction snapshots.

    `added` and `removed` sum the completed transactions whose id is absent from the other snapshot. All other
    changes count as `restated`: corrected amounts, status changes and reassignments between accounts.
    """
    entry = struct("account_id", "amount", is_settled().alias("settled"))
    joined_df = old_df.select("transaction_id", entry.alias("old")).join(
        new_df.select("transaction_id", entry.alias("new")), "transaction_id", "full"
    )
    is_unmatched = (col("old").isNull() | col("new").isNull()).alias("unmatched")
    entries_df = joined_df.select(
        is_unmatched, posexplode(array("old", "new")).alias("side", "entry")
    ).filter("entry.settled")

    def sum_amount(alias: str, condition: str) -> Column:
        return zeroifnull(F.sum(when(expr(condition), col("entry.amount")))).alias(
            alias
        )

    totals_df = entries_df.groupBy("entry.account_id").agg(
        sum_amount("old_net", "side = 0"),
        sum_amount("added", "side = 1 AND unmatched"),
        sum_amount("removed", "side = 0 AND unmatched"),
        sum_amount("new_net", "side = 1"),
    )
    totals_df = totals_df.withColumn(
        "restated", expr("new_net - old_net - added + removed")
    )
    amount_columns = ("old_net", "added", "removed", "restated", "new_net")
    return totals_df.select(
        "account_id", *(col(name).cast(MONEY_TYPE) for name in amount_columns)
    )


def balance_rollforward(
    spark: SparkSession, root: str, offered: str | None = None
) -> DataFrame:
    """Break down each account's net change in a new delivery into added, removed and restated amounts.

    Each delivery is validated independently. See `load_current_and_candidate` for `root` and `offered`.
    """
    current, candidate = load_current_and_candidate(spark, root, "ledger", offered)
    return roll_forward(current.read("transactions"), candidate.read("transactions"))
