"""Discover the extracts in a delivery and read each according to its file format.

A table is delivered as `<dataset>_<table>.parquet`, `.csv` or `.sql`, each a file or a directory of files.
A whole dataset may instead be delivered as a single SQL dump, `<dataset>.sql` or `<dataset>/<dataset>.sql`.
"""

from __future__ import annotations

import threading
import tomllib
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grainwise import files
from grainwise.errors import ExtractError
from grainwise.model import Dataset, Table
from grainwise.session import materialize, new_scratch_path
from grainwise.sources.conform import (
    conform_to_schema,
    require_conforming,
    find_nonconforming_records,
)
from grainwise.sources.csv_files import read_csv
from grainwise.sources.insert_scripts import read_dump, read_insert_scripts
from grainwise.sources.script_blocks import read_script_blocks, lines_to_blocks

DECLARATION_SUFFIX = ".dataset.toml"


def read_extract(
    spark: SparkSession, path: str, dataset: Dataset, table: Table
) -> DataFrame:
    """Read one table's extract with its source schema, to be validated by `conform_to_schema`.

    A load scans an extract more than once, so text formats are parsed and materialized to scratch space first.
    """
    if path.endswith(".sql"):
        return materialize(
            read_insert_scripts(spark, path, table, dataset.full_name(table))
        )
    return (
        read_csv(spark, path, table)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


class Delivery:
    """The extracts of one dataset under the directory `root`. Each extract or dump is parsed at most once.

    Args:
        prefix: the file name prefix of the extracts, for directories that contain multiple deliveries.
        dump_lines: the name of a Parquet table that stores the dump in `line_no` and `line` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: Dataset,
        prefix: str = "",
        dump_lines: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.dataset = dataset
        self._name = name = prefix + dataset.name
        self._dump_lines = dump_lines
        self._dumps = (
            [f"{dump_lines}.parquet"]
            if dump_lines
            else [f"{name}.sql", f"{name}/{name}.sql"]
        )
        self._rows: dict[str, DataFrame] = {}
        self._parsing_dump = threading.Lock()

    def _own_names(self, table: Table) -> list[str]:
        return (
            []
            if self._dump_lines
            else [
                f"{self._name}_{table.name}.{extension}"
                for extension in ("parquet", "csv", "sql")
            ]
        )

    @cached_property
    def present(self) -> set[str]:
        """The names of the extracts that exist under `root`."""
        candidate_names = [
            *self._dumps,
            *(name for table in self.dataset.tables for name in self._own_names(table)),
        ]
        return files.find_existing_paths(self.spark, self.root, candidate_names)

    @cached_property
    def identity(self) -> str:
        """A key that matches for two deliveries only if `as_parquet` yields the same paths and schemas for both."""
        needs_parsing = self._dump_lines or any(
            not name.endswith(".parquet") for name in self.present
        )
        return (
            uuid.uuid4().hex
            if needs_parsing
            else f"{files.qualify_path(self.spark, self.root)}/{self._name} {self.dataset}"
        )

    def path(self, table: Table) -> str:
        """Return the path of a table's extract or dump. Raises ExtractError unless exactly one exists."""
        matches = sorted(
            self.present.intersection(self._own_names(table) + self._dumps)
        )
        if len(matches) != 1:
            reason = f"comes in several forms, {matches}," if matches else "is missing"
            raise ExtractError(
                f"the extract of {self._name}_{table.name} {reason} under {self.root}"
            )
        return f"{self.root}/{matches[0]}"

    def rows(self, table: Table) -> DataFrame:
        """Return a table's raw rows, in the same form as `read_extract`."""
        path = self.path(table)
        if path.removeprefix(f"{self.root}/") in self._dumps:
            with self._parsing_dump:
                self._rows = self._rows or read_dump(
                    self._dump_blocks(path), self.dataset
                )
        elif table.name not in self._rows:
            self._rows[table.name] = read_extract(self.spark, path, self.dataset, table)
        return self._rows[table.name]

    def _dump_blocks(self, path: str) -> DataFrame:
        return (
            lines_to_blocks(self.spark.read.parquet(path))
            if self._dump_lines
            else read_script_blocks(self.spark, path)
        )

    def as_parquet(self, table: Table) -> str:
        """Return the path of a table's extract as Parquet, converting text formats first.

        Raises ExtractError if a text record does not conform to the schema.
        """
        path = self.path(table)
        if path.endswith(".parquet") and not self._dump_lines:
            return path
        raw_df = self.rows(table)
        source_table = table.as_delivered()
        scratch_path = new_scratch_path(self.spark)
        require_conforming(find_nonconforming_records(raw_df, source_table), path)
        conform_to_schema(raw_df, source_table).select(*table.columns).write.parquet(
            scratch_path
        )
        return scratch_path


def discover_datasets(
    spark: SparkSession, root: str, known: Iterable[Dataset] = ()
) -> list[Dataset]:
    """Return the datasets that have at least one extract under `root`, sorted by name.

    In addition to the `known` datasets, a delivery can declare its own in `<name>.dataset.toml` files.
    """
    datasets_by_name = {dataset.name: dataset for dataset in known}
    for file_name in files.list_directory(spark, root):
        if file_name.endswith(DECLARATION_SUFFIX):
            dataset = Dataset.from_dict(
                tomllib.loads(files.read_text(spark, f"{root}/{file_name}"))
            )
            datasets_by_name[dataset.name] = dataset
    return [
        dataset
        for _, dataset in sorted(datasets_by_name.items())
        if Delivery(spark, root, dataset).present
    ]
