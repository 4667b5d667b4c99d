"""Jobs for the ledger dataset: signed amount metrics, balances, merchants and transfers."""

from grainwise.ledger.accounts import account_balances, account_running_balance
from grainwise.ledger.dumps import audit_text_delivery, load_dump
from grainwise.ledger.loading import check_ledger_totals, load_ledger
from grainwise.ledger.merchants import (
    merchant_category_flows,
    merchant_volumes,
    transactions_with_merchant,
)
from grainwise.ledger.readings import (
    copy_distortion,
    flows_by_type,
    net_by_status,
    net_by_status_scope,
    signed_amounts,
)
from grainwise.ledger.rollforward import balance_rollforward
from grainwise.ledger.transactions import (
    credits_and_debits,
    settled_transactions,
    sign_type_mismatches,
    sorted_listing,
    transactions_typed,
)
from grainwise.ledger.transfers import transfer_leg_pairs, transfer_offsets

__all__ = [
    "account_balances",
    "account_running_balance",
    "audit_text_delivery",
    "balance_rollforward",
    "check_ledger_totals",
    "copy_distortion",
    "credits_and_debits",
    "flows_by_type",
    "load_dump",
    "load_ledger",
    "merchant_category_flows",
    "merchant_volumes",
    "net_by_status",
    "net_by_status_scope",
    "settled_transactions",
    "sign_type_mismatches",
    "signed_amounts",
    "sorted_listing",
    "transactions_typed",
    "transactions_with_merchant",
    "transfer_leg_pairs",
    "transfer_offsets",
]
