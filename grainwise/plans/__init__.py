"""Multi-step jobs that modify stored data: loads, appends and the drills that test them."""

from grainwise.plans.adhoc import run_sql
from grainwise.plans.changes import delivery_changes
from grainwise.plans.drills import restart_drill, strict_load_drill
from grainwise.plans.load import load_all, quarantine_summary

__all__ = [
    "delivery_changes",
    "load_all",
    "quarantine_summary",
    "restart_drill",
    "run_sql",
    "strict_load_drill",
]
