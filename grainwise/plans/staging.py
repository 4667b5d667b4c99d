"""Validate and write all tables of a dataset, then reconcile the written files with the valid rows.

Staged data is not visible to readers. Each completed table is checkpointed, so an interrupted load
resumes from its checkpoints when it is rerun on the same extracts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame

from grainwise import files
from grainwise.errors import IntegrityError
from grainwise.model import Control, Dataset, Measure, Table
from grainwise.operators.constraints import row_hash_sql
from grainwise.operators.fanout import join_profile
from grainwise.plans.lookups import get_lookup_copy_names, write_clustered
from grainwise.plans.receipts import StagingCheckpoints
from grainwise.plans.screening import (
    IS_VALID,
    KEPT,
    ValidationResult,
    build_empty_quarantine,
    get_quarantine_name,
    build_quarantine_parts,
    validate_and_write,
)
from grainwise.session import JobPool
from grainwise.sources.extracts import Delivery
from grainwise.sources.store import Release, Store, StoredTable

Metrics = dict[str, Decimal | None]

_KEY_CHECKSUM = "checksum of keys"
_PROFILE_COLUMNS = {
    Measure.JOINED: "joined_rows",
    Measure.CHILDLESS: "childless_parents",
}


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written and reconciled. `release` can be read, but is not published yet."""

    dataset: Dataset
    release: Release
    screened: Mapping[str, ValidationResult]


def stage_delivery(
    store: Store,
    delivery: Delivery,
    before_table: Callable[[str], None] | None = None,
    for_lookups: bool = False,
) -> StagedLoad:
    """Stage the extracts of a delivery. Each table starts as soon as its parent tables are staged.

    Args:
        before_table: callback invoked with each table's name just before it is staged. Use it to report
            progress, or raise from it to abort the load.
        for_lookups: cluster the tables by foreign key, as described in `lookups`.
    """
    return _StagingRun(
        store, delivery, before_table or (lambda name: None), for_lookups
    ).run()


def stage_dataset(
    store: Store,
    root: str,
    dataset: Dataset,
    before_table: Callable[[str], None] | None = None,
) -> StagedLoad:
    """Stage a dataset's extracts from the `root` directory. See `stage_delivery`."""
    return stage_delivery(store, Delivery(store.spark, root, dataset), before_table)


def _build_control_aggregates(
    dataset: Dataset, table: Table, predicate: str
) -> dict[str, str]:
    """Build SQL aggregates for the single-table control totals, over the rows that match `predicate`.

    Cross-table controls depend only on primary and foreign keys, so a checksum of those keys serves as a
    proxy. If it matches before and after the write, so do the controls, and no table is validated twice.
    """
    key_hash = row_hash_sql([table.key, *(field.name for field in table.foreign_keys)])
    aggregates = {_KEY_CHECKSUM: f"bit_xor(IF({predicate}, {key_hash}, NULL))"}
    for control in dataset.controls:
        if control.table == table.name and control.measure == Measure.SUM:
            aggregates[control.name] = f"sum(IF({predicate}, {control.argument}, NULL))"
        elif control.table == table.name and control.measure == Measure.COUNT:
            aggregates[control.name] = f"count_if({predicate} AND ({control.argument}))"
    return aggregates


def to_metric_value(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


class _StagingRun:
    """A single staging run. Each step runs in its own thread and blocks on the tables it depends on."""

    def __init__(
        self,
        store: Store,
        delivery: Delivery,
        before_table: Callable[[str], None],
        for_lookups: bool,
    ) -> None:
        self._spark = store.spark
        self._store = store
        self._dataset = delivery.dataset
        self._before_table = before_table
        self._for_lookups = for_lookups
        self._extract = delivery.rows
        self._paths = {
            table.name: delivery.path(table) for table in self._dataset.tables
        }
        self._base = store.current()
        self._receipts = StagingCheckpoints(self._base)
        self._staged: dict[str, Future[ValidationResult]] = {}

    def run(self) -> StagedLoad:
        dataset = self._dataset
        cross_table_controls = [
            control
            for control in dataset.controls
            if control.measure in _PROFILE_COLUMNS
        ]
        with JobPool(
            self._spark, 4 * len(dataset.tables) + len(cross_table_controls)
        ) as pool:
            for table in dataset.tables:
                self._staged[table.name] = pool.submit(self._stage, table)
            quarantine_futures = {
                get_quarantine_name(table): pool.submit(self._quarantine, table)
                for table in dataset.tables
            }
            copy_futures = [
                pool.submit(self._copies, table)
                for table in dataset.tables
                if self._for_lookups
            ]
            checks = [
                pool.submit(self._reconcile_table, table) for table in dataset.tables
            ]
            checks += [
                pool.submit(self._reconcile_relation, control)
                for control in cross_table_controls
            ]
            # Resolve the views now so that an invalid one fails before publishing.
            for query in dataset.standalone_views():
                self._spark.sql(query)
        results = {name: future.result() for name, future in self._staged.items()}
        try:
            metrics = {
                name: value
                for check in checks
                for name, value in check.result().items()
            }
            quarantines = {
                name: future.result() for name, future in quarantine_futures.items()
            }
        except Exception as error:
            self._receipts.void(str(error))
            raise
        release = self._release(results, quarantines, metrics)
        lookup_copies = {
            name: copy
            for future in copy_futures
            for name, copy in future.result().items()
        }
        return StagedLoad(
            dataset,
            replace(release, tables={**release.tables, **lookup_copies}),
            results,
        )

    def _stage(self, table: Table) -> ValidationResult:
        source_signature = files.compute_path_signature(
            self._spark, self._paths[table.name]
        )
        if self._receipts.empty:
            # There are no checkpoints to reuse, so open the extract while the parent tables are still staging.
            self._extract(table)
        parent_folders = [
            self._staged[parent].result().kept.folder for parent in table.parents
        ]
        self._before_table(table.name)
        inputs = [
            asdict(self._dataset),
            table.name,
            source_signature,
            parent_folders,
            self._for_lookups,
        ]
        return self._receipts.reuse_or_make(inputs, lambda: self._write(table))

    def _write(self, table: Table) -> ValidationResult:
        totals = _build_control_aggregates(self._dataset, table, IS_VALID)
        for control in self._dataset.controls:
            if control.table == table.name and control.measure == Measure.JOINED:
                # Each valid row with a non-null foreign key has matched exactly one valid parent.
                totals[control.name] = (
                    f"count_if({IS_VALID} AND `{control.argument}` IS NOT NULL)"
                )
        result = validate_and_write(
            self._store,
            self._extract(table),
            table,
            self._parents(table),
            totals=totals,
        )
        if not (self._for_lookups and table.foreign_keys):
            return result
        clustered_part = write_clustered(
            self._store, table, [result.kept], table.foreign_keys[0].name
        )
        return replace(
            result,
            parts={
                **result.parts,
                KEPT: replace(result.kept, folder=clustered_part.folder),
            },
        )

    def _copies(self, table: Table) -> dict[str, StoredTable]:
        valid_parts = [self._staged[table.name].result().kept]
        return {
            name: StoredTable(
                table.schema,
                table.grain,
                (write_clustered(self._store, table, valid_parts, column),),
            )
            for column, name in get_lookup_copy_names(table).items()
        }

    def _quarantine(self, table: Table) -> StoredTable:
        result = self._staged[table.name].result()
        return build_empty_quarantine(table).adding(
            build_quarantine_parts(
                self._store, table, result, lambda: self._extract(table)
            )
        )

    def _parents(self, table: Table) -> dict[str, DataFrame]:
        return {
            name: self._staged[name]
            .result()
            .as_parents(self._store, self._dataset.table(name))
            for name in table.parents
        }

    def _written(self, table: Table) -> DataFrame:
        return self._store.read(table.schema, [self._staged[table.name].result().kept])

    def _reconcile_table(self, table: Table) -> Metrics:
        name = self._dataset.full_name(table)
        result = self._staged[table.name].result()
        aggregates = {
            name: "count(*)",
            **_build_control_aggregates(self._dataset, table, "true"),
        }
        actual_df = self._written(table).selectExpr(
            *(f"{sql} AS `{metric}`" for metric, sql in aggregates.items())
        )
        metrics = _reconcile_metrics(
            actual_df.first().asDict(), {name: result.kept.rows, **result.totals}
        )
        return {
            metric: value
            for metric, value in metrics.items()
            if metric != _KEY_CHECKSUM
        }

    def _reconcile_relation(self, control: Control) -> Metrics:
        child = self._dataset.table(control.table)
        parent = self._dataset.table(child.field(control.argument).parent)
        profile = join_profile(
            self._written(parent), parent.key, self._written(child), control.argument
        )
        actual = {
            control.name: profile.select(_PROFILE_COLUMNS[control.measure]).first()[0]
        }
        return _reconcile_metrics(
            actual, {**actual, **self._staged[child.name].result().totals}
        )

    def _release(
        self,
        results: dict[str, ValidationResult],
        quarantines: dict[str, StoredTable],
        metrics: Metrics,
    ) -> Release:
        tables = {
            table.name: StoredTable(
                table.schema, table.grain, (results[table.name].kept,)
            )
            for table in self._dataset.tables
        }
        rejected_count = sum(quarantine.rows for quarantine in quarantines.values())
        control_totals = {
            name: None if value is None else str(value)
            for name, value in metrics.items()
        }
        metadata = {
            "dataset": asdict(self._dataset),
            "control_line": {**control_totals, "rejected_rows": str(rejected_count)},
        }
        return Release(
            self._store, self._base.number + 1, tables | quarantines, metadata
        )


def _reconcile_metrics(
    actual: Mapping[str, object], expected: Mapping[str, object]
) -> Metrics:
    """Return the metrics of the written files, raising IntegrityError if any differs from its expected value."""
    metrics = {name: to_metric_value(value) for name, value in actual.items()}
    if mismatches := [
        name
        for name, value in metrics.items()
        if value != to_metric_value(expected[name])
    ]:
        details = "; ".join(
            f"{name} is {metrics[name]}, expected {expected[name]}"
            for name in mismatches
        )
        raise IntegrityError(f"the written files differ from the kept rows: {details}")
    return metrics
