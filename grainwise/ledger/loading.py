"""Load the ledger dataset and reconcile a delivery against its control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainwise.datasets import LEDGER
from grainwise.functions.money import MONEY_TYPE, signed_amount_aggregates
from grainwise.ledger.readings import is_settled
from grainwise.operators.gates import (
    MetricValue,
    compare_metrics,
    resolve_expected_metrics,
    require_match,
)
from grainwise.operators.reshape import unpivot_measures
from grainwise.plans.load import control_line, load_dataset
from grainwise.sources.tables import open_dataset

# Control totals for the sample delivery.
SAMPLE_TOTALS = {"credits": "4600.00", "debits": "-948.90", "net": "3651.10"}


def load_ledger(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Load and publish the ledger tables and views, quarantining invalid rows, and return the control totals."""
    return control_line(load_dataset(spark, root, LEDGER, warehouse))


def check_ledger_totals(
    spark: SparkSession,
    root: str,
    credits: MetricValue | None = None,
    debits: MetricValue | None = None,
    net: MetricValue | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Reconcile completed credits, debits and net against control totals, raising on a mismatch if `enforce` is set.

    Only the totals provided are compared. If none are provided, `SAMPLE_TOTALS` is used.
    """
    expected = resolve_expected_metrics(
        SAMPLE_TOTALS, credits=credits, debits=debits, net=net
    )
    settled_df = open_dataset(spark, root, LEDGER).rows(
        "transactions", where=is_settled()
    )
    report_df = compare_metrics(
        unpivot_measures(
            settled_df.agg(*signed_amount_aggregates()).select(*expected), MONEY_TYPE
        ),
        expected,
    )
    if enforce:
        require_match(report_df, "ledger totals")
    return report_df
