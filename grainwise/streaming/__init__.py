"""Structured Streaming jobs that incrementally update stored tables with exactly-once semantics."""

from grainwise.streaming.jobs import (
    stream_appointment_state,
    stream_checked_ledger,
    stream_customer_revenue,
    stream_daily_signed_amounts,
)

__all__ = [
    "stream_appointment_state",
    "stream_checked_ledger",
    "stream_customer_revenue",
    "stream_daily_signed_amounts",
]
