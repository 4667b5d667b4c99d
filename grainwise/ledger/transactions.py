"""Row-level transaction queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grainwise.datasets.ledger import LEDGER, TRANSACTIONS
from grainwise.datasets.views import build_typed_view
from grainwise.functions.money import is_credit, is_debit, entry_side
from grainwise.ledger.readings import is_settled
from grainwise.operators.numbering import with_row_number
from grainwise.operators.ordering import SortKey, build_sort_order
from grainwise.sources.tables import open_dataset


def transactions_typed(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Return transactions with `transaction_date` parsed as a date. Invalid values become null, or raise if `strict`."""
    return open_dataset(spark, root, LEDGER).view(
        build_typed_view(TRANSACTIONS, strict)
    )


def settled_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return deduplicated settled transactions."""
    return open_dataset(spark, root, LEDGER).rows(
        "transactions", where=is_settled(), columns=TRANSACTIONS.columns[1:]
    )


def credits_and_debits(spark: SparkSession, root: str) -> DataFrame:
    """Classify each transaction as a credit or debit by its sign, excluding zero and null amounts."""
    amount = col("amount")
    nonzero_df = open_dataset(spark, root, LEDGER).rows(
        "transactions", where=is_credit(amount) | is_debit(amount)
    )
    return nonzero_df.select(
        "transaction_id", "account_id", "amount", entry_side(amount).alias("side")
    )


def sign_type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Find debits and credits whose sign contradicts their type, such as refunds, which a sum by type misclassifies."""
    declared_type = col("transaction_type")
    actual_side = entry_side(col("amount"))
    mismatches_df = open_dataset(spark, root, LEDGER).rows(
        "transactions",
        where=declared_type.isin("debit", "credit") & (actual_side != declared_type),
    )
    return mismatches_df.select(
        "transaction_id",
        "account_id",
        "amount",
        declared_type,
        "status",
        actual_side.alias("side"),
    )


def sorted_listing(
    spark: SparkSession,
    root: str,
    keys: Sequence[SortKey] = (1,),
    nulls: str = "high",
    folder: str | None = None,
) -> DataFrame:
    """Export all transaction rows sorted by `keys` (column names or ordinals) and return them with row numbers.

    `folder` must not already exist. Reading its files in filename order preserves the sort order.
    """
    transactions_df = open_dataset(spark, root, LEDGER).delivered("transactions")
    numbered_df = with_row_number(
        transactions_df, build_sort_order(transactions_df, keys, nulls), folder=folder
    )
    return numbered_df.select("position", *transactions_df.columns)
