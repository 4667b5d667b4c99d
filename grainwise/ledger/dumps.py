"""Audit or load a ledger delivered as a single SQL dump.

The dump is read from the Parquet table `dump_lines` (`line_no`, `line`) if it exists under the root, and
otherwise from `ledger/ledger.sql` or `ledger.sql`. The audit also accepts CSV files or one script per table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grainwise import files
from grainwise.datasets import LEDGER
from grainwise.operators.gates import require_no_violations
from grainwise.operators.reshape import with_labels, union_by_name
from grainwise.plans.load import get_dataset_store, publish_load
from grainwise.plans.staging import stage_delivery
from grainwise.quality.checks import find_rule_violations
from grainwise.sources.extracts import Delivery
from grainwise.sources.tables import open_delivery

DUMP_LINES = "dump_lines"


def _build_delivery(spark: SparkSession, root: str, name: str) -> Delivery:
    has_dump_lines = files.exists(spark, f"{root}/{DUMP_LINES}.parquet")
    return Delivery(
        spark,
        root,
        replace(LEDGER, name=name),
        dump_lines=DUMP_LINES if has_dump_lines else None,
    )


def load_dump(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    name: str = LEDGER.name,
) -> DataFrame:
    """Load, validate and publish a ledger SQL dump as the dataset `name`, and return all published rows.

    The result is a union of all tables. Each row has its `table_name`, its primary key as `row_key`, and
    nulls in the columns that belong only to other tables.
    """
    release = publish_load(
        stage_delivery(
            get_dataset_store(spark, warehouse, name),
            _build_delivery(spark, root, name),
        )
    )
    return union_by_name(
        with_labels(
            release.read(table.name).select(col(table.key).alias("row_key"), "*"),
            table_name=table.name,
        )
        for table in LEDGER.tables
    )


def audit_text_delivery(
    spark: SparkSession, root: str, name: str = LEDGER.name, enforce: bool = False
) -> DataFrame:
    """Report duplicate keys, missing values, orphan rows and invalid dates in a text delivery without loading it.

    Unparseable input raises ExtractError. Rule violations raise only if `enforce` is set.
    """
    violations_df = find_rule_violations(
        open_delivery(_build_delivery(spark, root, name))
    )
    if enforce:
        require_no_violations(violations_df, "the delivery breaks its rules")
    return violations_df
