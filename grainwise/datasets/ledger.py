"""Ledger dataset: bank accounts and transactions with signed amounts and an optional merchant."""

from grainwise.datasets.views import build_typed_view
from grainwise.model import Control, Dataset, Field, Measure, Repeats, Table, View

# A transaction counts as settled only if its status matches this value exactly.
SETTLED_STATUS = "completed"

ACCOUNTS = Table(
    "accounts",
    grain="One bank account. A holder may have several.",
    repeats=Repeats.ANYTHING,
    fields=(
        Field("account_id", "bigint"),
        Field("customer_name", "string", comment="The account holder."),
        Field("account_type", "string"),
        Field("opened_at", "string", holds="date"),
    ),
)

MERCHANTS = Table(
    "merchants",
    grain="One merchant.",
    repeats=Repeats.NEVER,
    fields=(
        Field("merchant_id", "bigint"),
        Field("merchant_name", "string"),
        Field("category", "string", comment="The merchant's trade."),
    ),
)

TRANSACTIONS = Table(
    "transactions",
    grain="One movement on an account. A transfer is two of them, and no column links the two.",
    repeats=Repeats.COPIES,
    fields=(
        Field("transaction_id", "bigint"),
        Field("account_id", "bigint", parent="accounts"),
        Field(
            "merchant_id",
            "bigint",
            required=False,
            parent="merchants",
            comment="Null if no merchant took part.",
        ),
        Field(
            "amount",
            "decimal(12,2)",
            comment="Signed: below zero is a debit. A plain sum is the net.",
        ),
        Field("transaction_type", "string", codes=("debit", "credit", "transfer")),
        Field("transaction_date", "string", holds="date"),
        Field("status", "string", codes=(SETTLED_STATUS, "pending", "failed")),
    ),
)

SIGNED_AMOUNTS = View(
    "signed_amounts",
    comment="Four readings of the completed transactions: net, credits, debits and volume.",
    sql=f"""
        SELECT measure, CAST(value AS DECIMAL(38, 2)) AS value, reading
        FROM (
            SELECT stack(4,
                'net', sum(amount), 'Change in balance: debits cancel credits.',
                'credits', sum(amount) FILTER (WHERE amount > 0), 'Money in.',
                'debits', sum(amount) FILTER (WHERE amount < 0), 'Money out, as a negative number.',
                'volume', sum(abs(amount)), 'Money moved in either direction.'
            ) AS (measure, value, reading)
            FROM {{distinct_transactions:status = '{SETTLED_STATUS}'}}
        )""",
)

LEDGER = Dataset(
    "ledger",
    tables=(ACCOUNTS, MERCHANTS, TRANSACTIONS),
    views=(build_typed_view(TRANSACTIONS), SIGNED_AMOUNTS),
    controls=(
        Control(
            "credits",
            Measure.SUM,
            "transactions",
            f"IF(status = '{SETTLED_STATUS}' AND amount > 0, amount, NULL)",
        ),
        Control(
            "debits",
            Measure.SUM,
            "transactions",
            f"IF(status = '{SETTLED_STATUS}' AND amount < 0, amount, NULL)",
        ),
        Control(
            "net",
            Measure.SUM,
            "transactions",
            f"IF(status = '{SETTLED_STATUS}', amount, NULL)",
        ),
        Control(
            "without_merchant", Measure.COUNT, "transactions", "merchant_id IS NULL"
        ),
    ),
)
