"""Load datasets from raw extracts into a warehouse: validate first, then publish atomically.

A warehouse has one directory per dataset. Every load is a full refresh from the extracts, so loads
are idempotent and overwrite any changes made between runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from grainwise.datasets import DATASETS
from grainwise.errors import (
    DeclarationError,
    ExtractError,
    IntegrityError,
    PublishError,
)
from grainwise.functions.money import MONEY_TYPE
from grainwise.model import Dataset
from grainwise.operators.gates import MetricValue
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.screening import get_quarantine_name
from grainwise.plans.staging import StagedLoad, to_metric_value, stage_delivery
from grainwise.session import (
    JobPool,
    run_in_parallel,
    new_scratch_path,
    create_literal_df,
)
from grainwise.sources.conform import COLUMN, REASON
from grainwise.sources.extracts import Delivery, discover_datasets
from grainwise.sources.store import Release, Store
from grainwise.sources.tables import open_release, publish

_log = logging.getLogger(__name__)


class LoadRejectedError(IntegrityError):
    """Raised when a load fails validation and publishes nothing. Inspect `staged` to find the cause."""

    def __init__(self, staged: StagedLoad, violations: list[str]) -> None:
        super().__init__(
            f"the load of {staged.dataset.name} is refused: " + "; ".join(violations)
        )
        self.staged = staged


def get_dataset_store(spark: SparkSession, warehouse: str | None, name: str) -> Store:
    """Return a dataset's store in the warehouse, or a new store in scratch space if no warehouse is given."""
    return Store(spark, f"{warehouse or new_scratch_path(spark)}/{name}")


def load_dataset(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    warehouse: str | None = None,
    *,
    strict: bool = False,
    expected: Mapping[str, MetricValue] | None = None,
    before_table: Callable[[str], None] | None = None,
    for_lookups: bool = False,
) -> Release:
    """Load one dataset, replacing its previous load, and register its tables and views in the release's namespace.

    Args:
        warehouse: where to publish. If omitted, the load is a trial run in scratch space.
        strict: reject the whole load on any invalid or duplicate row, instead of quarantining or deduplicating.
        expected: control totals declared by the sender; any mismatch rejects the load.
        before_table, for_lookups: see `stage_delivery`.
    """
    store = get_dataset_store(spark, warehouse, dataset.name)
    staged = stage_delivery(
        store, Delivery(spark, root, dataset), before_table, for_lookups
    )
    return publish_load(staged, strict=strict, expected=expected)


def publish_load(
    staged: StagedLoad,
    *,
    strict: bool = False,
    expected: Mapping[str, MetricValue] | None = None,
) -> Release:
    """Run the final checks on a staged load, register its tables and views, and make it the current release."""
    violations = _describe_bad_rows(staged) if strict else []
    control_totals = staged.release.notes["control_line"]
    violations += [
        f"{metric} is {control_totals.get(metric)}, expected {expected_value}"
        for metric, expected_value in (expected or {}).items()
        if control_totals.get(metric) is None
        or to_metric_value(control_totals[metric]) != to_metric_value(expected_value)
    ]
    if violations:
        raise LoadRejectedError(staged, violations)
    release = publish(staged.release)
    _log.info(
        "%s loaded: %s",
        staged.dataset.name,
        ", ".join(f"{metric} {value}" for metric, value in control_totals.items()),
    )
    return release


def _describe_bad_rows(staged: StagedLoad) -> list[str]:
    violations = [
        f"{row.table_name}: {row.row_count} x {row.reason} ({row.column_name})"
        for row in rejection_counts(staged.release).collect()
    ]
    for table in staged.dataset.tables:
        validation = staged.screened[table.name]
        quarantine = staged.release.table(get_quarantine_name(table))
        if (
            duplicate_count := validation.offered_rows
            - validation.kept.rows
            - quarantine.rows
        ):
            violations.append(
                f"{staged.dataset.full_name(table)}: {duplicate_count} x repeated row"
            )
    return sorted(violations)


def find_datasets(
    spark: SparkSession, root: str, only: str | None = None
) -> list[Dataset]:
    """Return the datasets with extracts under `root`, or `only` the named one. Raises if none is found."""
    datasets = [
        dataset
        for dataset in discover_datasets(spark, root, DATASETS)
        if only in (None, dataset.name)
    ]
    if not datasets:
        raise ExtractError(f"found no extracts of {only or 'any dataset'} under {root}")
    return datasets


def load_datasets(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    only: str | None = None,
    *,
    strict: bool = False,
    expected: Mapping[str, MetricValue] | None = None,
    for_lookups: bool = False,
) -> dict[str, Release]:
    """Load every dataset found under `root`, or `only` the named one. Other datasets are left untouched.

    Datasets are staged in parallel and published in name order, stopping at the first failure. Each
    `expected` value applies to the datasets whose control totals include that metric.
    """
    datasets, expected = find_datasets(spark, root, only), expected or {}
    if unknown_metrics := set(expected).difference(
        *(dataset.metrics for dataset in datasets)
    ):
        raise DeclarationError(f"no control line has {sorted(unknown_metrics)}")

    def stage(dataset: Dataset) -> StagedLoad:
        store = get_dataset_store(spark, warehouse, dataset.name)
        return stage_delivery(
            store, Delivery(spark, root, dataset), for_lookups=for_lookups
        )

    releases = {}
    with JobPool(spark, len(datasets)) as pool:
        futures = [pool.submit(stage, dataset) for dataset in datasets]
        for dataset, future in zip(datasets, futures, strict=True):
            expected_totals = {
                metric: value
                for metric, value in expected.items()
                if metric in dataset.metrics
            }
            releases[dataset.name] = publish_load(
                future.result(), strict=strict, expected=expected_totals
            )
    return releases


def get_current_release(spark: SparkSession, warehouse: str, name: str) -> Release:
    """Return the current release of a dataset. Raises PublishError if it has never been loaded."""
    release = get_dataset_store(spark, warehouse, name).current()
    if not release.number:
        raise PublishError(f"no dataset {name!r} is published in {warehouse}")
    return release


def use_dataset(spark: SparkSession, warehouse: str, name: str) -> str:
    """Resolve unqualified SQL names in this session to a dataset's current release, and return its namespace.

    The session stays pinned to that release, regardless of later publishes, until this is called again.
    """
    tables = open_release(get_current_release(spark, warehouse, name))
    tables.register()
    spark.catalog.setCurrentDatabase(tables.namespace)
    return tables.namespace


def resolve_dataset(spark: SparkSession, root: str, name: str) -> Dataset:
    """Return the definition of a dataset, where `root` is either a warehouse or a directory of extracts."""
    release = get_dataset_store(spark, root, name).current()
    return (
        open_release(release).dataset
        if release.number
        else find_datasets(spark, root, name)[0]
    )


def get_or_load_release(
    spark: SparkSession, root: str, name: str, for_lookups: bool = False
) -> Release:
    """Return a dataset's current release if `root` is a warehouse; otherwise load its extracts into scratch space."""
    release = get_dataset_store(spark, root, name).current()
    if release.number:
        return release
    return load_dataset(
        spark, root, resolve_dataset(spark, root, name), for_lookups=for_lookups
    )


def control_line(release: Release, value_type: str = MONEY_TYPE) -> DataFrame:
    """Return the control totals that a load computed on its published files, as `metric` and `value` rows."""
    totals_df = create_literal_df(
        release.store.spark,
        release.notes["control_line"].items(),
        "metric string, value string",
    )
    return totals_df.withColumn("value", totals_df["value"].cast(value_type))


def rejection_counts(release: Release) -> DataFrame:
    """Count a release's quarantined rows by table, reason and column."""
    dataset = Dataset.from_dict(release.notes["dataset"])
    rejected_df = union_by_position(
        with_labels(
            release.read(get_quarantine_name(table)).select(REASON, COLUMN),
            table_name=dataset.full_name(table),
        )
        for table in dataset.tables
    )
    return (
        rejected_df.groupBy(*rejected_df.columns)
        .count()
        .toDF("table_name", "reason", "column_name", "row_count")
    )


def quarantine_summary(
    spark: SparkSession, root: str, only: str | None = None
) -> DataFrame:
    """Summarize rejected rows by table, reason and column, for reporting back to the data provider.

    If `root` is a directory of extracts, this runs a trial load first.
    """
    names = [only] if only else [dataset.name for dataset in DATASETS]
    return union_by_position(
        map(
            rejection_counts,
            run_in_parallel(
                spark, lambda name: get_or_load_release(spark, root, name), names
            ),
        )
    )


def load_all(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    only: str | None = None,
    strict: bool = False,
    for_lookups: bool = False,
) -> DataFrame:
    """Load the datasets under `root` and return each published table's row count, reject count and highest key."""
    summary = []
    for name, release in load_datasets(
        spark, root, warehouse, only, strict=strict, for_lookups=for_lookups
    ).items():
        dataset = Dataset.from_dict(release.notes["dataset"])
        for table in dataset.tables:
            stored_table = release.tables[table.name]
            quarantine = release.tables[get_quarantine_name(table)]
            summary.append(
                (
                    name,
                    dataset.full_name(table),
                    stored_table.rows,
                    quarantine.rows,
                    stored_table.max_key,
                )
            )
    schema = "dataset string, table_name string, row_count bigint, rejected_rows bigint, max_key bigint"
    return create_literal_df(spark, summary, schema)
