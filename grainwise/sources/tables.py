"""Read the tables and views of a dataset from either raw extracts or a published load.

Each release and each extract folder has its own namespace in the SQL catalog, and a name in that namespace
is never repointed to other files. A reader that has resolved the namespace therefore sees a consistent
snapshot of one release, regardless of concurrent loads, appends or reports.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from grainwise import files
from grainwise.errors import DeclarationError, ExtractError, PublishError
from grainwise.functions.text import short_hash
from grainwise.model import Dataset, Repeats, ViewSource, Table, View
from grainwise.operators.spread import repartition_for_grouping
from grainwise.sources import catalog
from grainwise.sources.extracts import Delivery
from grainwise.sources.store import Release, Store

# Catalog names and the current namespace are shared session state, so access is serialized across threads.
_catalog_lock = threading.RLock()


@dataclass(frozen=True)
class Tables:
    """The tables of a dataset at one location. `loaded` means that the rows are typed and unique by key."""

    spark: SparkSession
    dataset: Dataset
    namespace: str
    paths: Callable[[Table], Sequence[str]]
    loaded: bool

    def delivered(self, name: str) -> DataFrame:
        """Read all rows of a table, including duplicates."""
        table = self.dataset.table(name)
        return self.spark.read.schema(self._schema(table)).parquet(*self.paths(table))

    def rows(
        self,
        name: str,
        where: Column | None = None,
        columns: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table with exact duplicates removed. `where` is applied before the shuffle.

        If rows with the same key are always identical, only the columns used downstream are read and shuffled.
        String columns among them force a sort-based aggregate, unless `columns` lists all required non-key columns.
        `by` lists high-cardinality columns that the caller groups by next, so that both steps share one shuffle.
        """
        table = self.dataset.table(name)
        df = (
            self.delivered(name)
            if where is None
            else self.delivered(name).filter(where)
        )
        selected_columns = [table.key, *columns] if columns else table.columns
        if by or self._repeats(table) != Repeats.NEVER:
            df = repartition_for_grouping(df, by or [table.key])
        match self._repeats(table):
            case Repeats.NEVER:
                return df.select(*selected_columns)
            case Repeats.COPIES:
                return (
                    df.select(*selected_columns).distinct()
                    if columns
                    else df.dropDuplicates([table.key, *by])
                )
            case _:
                return df.distinct().select(*selected_columns)

    def counted(self, name: str) -> DataFrame:
        """Deduplicate like `rows`, adding a `copies` column with the number of occurrences of each row."""
        table = self.dataset.table(name)
        df = self.delivered(name)
        copy_count = count("*").alias("copies")
        match self._repeats(table):
            case Repeats.NEVER:
                return df.withColumn("copies", lit(1))
            case Repeats.COPIES:
                return df.groupBy(table.key).agg(
                    *map(expr, _first_value_aggregates(table)), copy_count
                )
            case _:
                return df.groupBy(*table.columns).agg(copy_count)

    def view(self, view: View | str) -> DataFrame:
        """Create or replace a view in the dataset's namespace and return it as a DataFrame.

        Accepts the name of a declared view, or a new `View`, which may reference declared views.
        """
        if isinstance(view, str):
            view = self.dataset.view(view)
        elif any(
            view.name == relation.name and view != relation
            for relation in (*self.dataset.tables, *self.dataset.views)
        ):
            raise DeclarationError(
                f"dataset {self.dataset.name} already declares {view.name!r}"
            )
        with _catalog_lock:
            catalog.define_namespace(self.spark, self.namespace)
            return self.spark.table(self._define(view, set()))

    def register(self) -> None:
        """Register all tables and views in the dataset's namespace."""
        with _catalog_lock:
            catalog.define_namespace(self.spark, self.namespace)
            registered_names: set[str] = set()
            for relation in (*self.dataset.tables, *self.dataset.views):
                self._define(relation, registered_names)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified names to the dataset's tables and views."""
        with _catalog_lock:
            self.register()
            with catalog.using(self.spark, self.namespace):
                return self.spark.sql(statement)

    def _schema(self, table: Table) -> StructType:
        return table.schema if self.loaded else table.extract_schema

    def _repeats(self, table: Table) -> Repeats:
        return Repeats.NEVER if self.loaded else table.repeats

    def _define(self, relation: Table | View, registered_names: set[str]) -> str:
        """Register a table, or a view and its dependencies, unless already registered. Return its qualified name."""
        qualified_name = f"{self.namespace}.{relation.name}"
        if qualified_name in registered_names:
            return qualified_name
        registered_names.add(qualified_name)
        if isinstance(relation, Table):
            # A catalog table over a missing path would read as empty instead of failing.
            if missing_paths := [
                path
                for path in self.paths(relation)
                if not files.exists(self.spark, path)
            ]:
                raise ExtractError(
                    f"the files of {relation.name} are missing: {missing_paths}"
                )
            catalog.define_table(
                self.spark,
                qualified_name,
                self._schema(relation),
                self.paths(relation),
                relation.grain,
                not self.loaded,
            )
        else:
            query = relation.render(
                lambda source: self._relation(source, registered_names)
            )
            # Replacing a view briefly drops it, so avoid that for a release's declared views, which are immutable.
            is_immutable = self.loaded and relation in self.dataset.views
            catalog.define_view(
                self.spark,
                qualified_name,
                query,
                relation.comment,
                replace=not is_immutable,
            )
        return qualified_name

    def _relation(self, source: ViewSource, registered_names: set[str]) -> str:
        """Resolve a view's placeholder to the SQL equivalent of `delivered` or `rows`."""
        if any(view.name == source.name for view in self.dataset.views):
            return source.filtered(
                self._define(self.dataset.view(source.name), registered_names)
            )
        table = self.dataset.table(source.name)
        source_sql = source.filtered(self._define(table, registered_names))
        match self._repeats(table) if source.distinct else Repeats.NEVER:
            case Repeats.NEVER:
                return source_sql
            case Repeats.COPIES:
                columns = [f"`{table.key}`", *_first_value_aggregates(table)]
                return f"(SELECT {', '.join(columns)} FROM {source_sql} GROUP BY `{table.key}`)"
            case _:
                return f"(SELECT DISTINCT * FROM {source_sql})"


def _first_value_aggregates(table: Table) -> list[str]:
    return [f"first(`{column}`) AS `{column}`" for column in table.columns[1:]]


def open_delivery(delivery: Delivery) -> Tables:
    """Open raw extracts in any format. Text formats are parsed on first use and must conform to the table's types."""
    dataset = delivery.dataset
    get_paths = functools.cache(lambda table: [delivery.as_parquet(table)])
    return Tables(
        delivery.spark,
        dataset,
        f"{dataset.name}_raw_{short_hash(delivery.identity)}",
        get_paths,
        loaded=False,
    )


def open_extracts(spark: SparkSession, root: str, dataset: Dataset) -> Tables:
    """Open the raw extracts of a dataset under `root`."""
    return open_delivery(Delivery(spark, root, dataset))


def open_release(release: Release) -> Tables:
    """Open a published load as a snapshot that later loads do not affect."""
    if "dataset" not in release.notes:
        raise PublishError(f"no dataset is published in {release.store.path}")
    dataset = Dataset.from_dict(release.notes["dataset"])
    store = release.store

    def get_paths(table: Table) -> list[str]:
        return [store.location(part) for part in release.table(table.name).parts]

    return Tables(
        store.spark,
        dataset,
        f"{dataset.name}_{release.number}_{release.tag}",
        get_paths,
        loaded=True,
    )


def publish(release: Release) -> Release:
    """Publish a release. If it contains a dataset, register its namespace first so readers never see it incomplete."""
    if "dataset" in release.notes:
        open_release(release).register()
    return release.store.publish(release)


def open_dataset(spark: SparkSession, root: str, dataset: Dataset) -> Tables:
    """Open the dataset's current load if `root` is a warehouse that has one, otherwise its raw extracts."""
    release = Store(spark, f"{root}/{dataset.name}").current()
    return (
        open_release(release) if release.number else open_extracts(spark, root, dataset)
    )
