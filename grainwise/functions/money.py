"""Exact monetary arithmetic. Amounts stay decimal from scan to result and are rounded only once, at the end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

MONEY_TYPE = "decimal(38,2)"


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Return quantity times price, or null if either is null."""
    return col(quantity) * col(price)


def total(amount: Column | str) -> Column:
    """Return the exact sum, ignoring nulls. The result is null, not zero, if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_where(amount: Column, condition: Column) -> Column:
    """Sum `amount` over the rows matching `condition`. Returns null if no rows match."""
    return total(when(condition, amount))


def is_credit(amount: Column) -> Column:
    """Check whether the amount is a credit (positive). Zero is neither a credit nor a debit."""
    return amount > 0


def is_debit(amount: Column) -> Column:
    """Check whether the amount is a debit (negative)."""
    return amount < 0


def entry_side(amount: Column) -> Column:
    """Classify an amount by its sign as 'credit', 'debit' or 'neither'. Returns null for a null amount."""
    return (
        when(is_credit(amount), "credit")
        .when(is_debit(amount), "debit")
        .when(amount == 0, "neither")
    )


def signed_amount_aggregates(amount: str = "amount") -> list[Column]:
    """Build the credits, debits (kept negative), net and volume aggregates for a signed amount column."""
    amount_col = col(amount)
    return [
        sum_where(amount_col, is_credit(amount_col)).alias("credits"),
        sum_where(amount_col, is_debit(amount_col)).alias("debits"),
        total(amount_col).alias("net"),
        total(F.abs(amount_col)).alias("volume"),
    ]


def round_money(amount: Column) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def divide_money(amount: Column, count: Column) -> Column:
    """Return `amount / count` rounded to two decimal places, half away from zero, or null if `count` is zero.

    Spark rounds a high-precision decimal quotient to as few as six places, so double rounding would turn
    2.3449999 into 2.35. Subtracting the remainder first truncates the quotient to exactly three places.
    """
    amount = amount.cast("decimal(32,2)")
    count = nullif(count, lit(0))
    return round_money((amount - amount % (count * lit(Decimal("0.001")))) / count)
