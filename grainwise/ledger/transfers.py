"""Internal transfers. The two legs share no transfer id, so they are matched on date and absolute amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from grainwise.datasets import LEDGER
from grainwise.functions.money import is_credit, is_debit, total
from grainwise.ledger.readings import is_settled
from grainwise.operators.numbering import with_running_totals
from grainwise.sources.tables import open_dataset

_TRANSFER_JOIN_KEYS = ("transaction_date", "magnitude")


def _is_transfer() -> Column:
    return col("transaction_type") == "transfer"


def _select_transfer_legs(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.select(
        "transaction_id",
        "transaction_date",
        "amount",
        F.abs("amount").alias("magnitude"),
    )


def transfer_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Return outgoing and incoming leg counts and their net per date string and absolute amount.

    The net is zero where the legs offset each other.
    """
    amount = col("amount")
    legs_df = _select_transfer_legs(
        open_dataset(spark, root, LEDGER).rows(
            "transactions", where=_is_transfer() & amount.isNotNull()
        )
    )
    return legs_df.groupBy(*_TRANSFER_JOIN_KEYS).agg(
        count_if(is_debit(amount)).alias("out_legs"),
        count_if(is_credit(amount)).alias("in_legs"),
        total(amount).alias("net"),
    )


def transfer_leg_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Match the legs of completed transfers one-to-one. Unmatched legs have a null counterpart id.

    Within each date and absolute amount, the k-th outgoing leg by id is paired with the k-th incoming leg.
    Pairing by rank scales linearly, whereas a self-join would fan out on common amounts.
    """
    ledger = open_dataset(spark, root, LEDGER)
    amount = col("amount")
    leg_id = col("transaction_id")
    is_leg = _is_transfer() & is_settled() & (amount != 0)
    ranked_df = with_running_totals(
        _select_transfer_legs(ledger.rows("transactions", where=is_leg)),
        {
            "outgoing": is_debit(amount).cast("int"),
            "incoming": is_credit(amount).cast("int"),
        },
        by=_TRANSFER_JOIN_KEYS,
        order=["transaction_id"],
        probe=_select_transfer_legs(ledger.delivered("transactions").filter(is_leg)),
    )
    rank = when(is_debit(amount), col("outgoing")).otherwise(col("incoming"))
    undated_leg_id = when(col("transaction_date").isNull(), leg_id)
    return (
        ranked_df.groupBy(
            *_TRANSFER_JOIN_KEYS, rank.alias("rank"), undated_leg_id.alias("alone")
        )
        .agg(
            F.max(when(is_debit(amount), leg_id)).alias("out_id"),
            F.max(when(is_credit(amount), leg_id)).alias("in_id"),
        )
        .drop("rank", "alone")
    )
