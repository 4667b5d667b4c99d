"""Publish multiple Parquet tables atomically.

Writers only add new folders under `data/`. These are invisible until a numbered manifest under
`releases/` references them, and creating that manifest is the commit. Readers therefore see a consistent
snapshot, a crashed writer leaves nothing visible, and no job overwrites or deletes data. A store
assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from grainwise import files
from grainwise.errors import PublishError
from grainwise.functions.text import short_hash, quote_literal
from grainwise.session import new_scratch_path, create_literal_df


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files, relative to the store path, with its row count and key range."""

    folder: str
    rows: int
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a manifest. The schema includes the column comments."""

    schema: StructType
    comment: str
    parts: tuple[Part, ...] = ()

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    @property
    def max_key(self) -> int | None:
        return max(
            (part.high for part in self.parts if part.high is not None), default=None
        )

    def adding(self, new_parts: Iterable[Part]) -> StoredTable:
        return replace(
            self, parts=(*self.parts, *(part for part in new_parts if part.rows))
        )


@dataclass(frozen=True)
class Release:
    """A snapshot of a store. Release 0 is the empty state before anything is published.

    `tag` uniquely identifies the release, distinguishing it even from a failed attempt with the same number.
    """

    store: Store
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    tag: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise PublishError(f"no table {name!r} is published in {self.store.path}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self.store.read(self.table(name).schema, self.table(name).parts)

    def replace_with(self, tables: Mapping[str, StoredTable], **notes: Any) -> Release:
        """Publish the next release, containing only the given tables."""
        return self.store.publish(Release(self.store, self.number + 1, tables, notes))

    def following(self, tables: Mapping[str, StoredTable], **notes: Any) -> Release:
        """Build the next release without publishing it, retaining any tables and notes that are not overridden."""
        return Release(
            self.store,
            self.number + 1,
            {**self.tables, **tables},
            {**self.notes, **notes},
        )

    def update_with(self, tables: Mapping[str, StoredTable], **notes: Any) -> Release:
        """Publish the release built by `following`."""
        return self.store.publish(self.following(tables, **notes))


class Store:
    """A folder of versioned releases. Defaults to a scratch path, which is useful for trial runs."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path or new_scratch_path(spark))
        self._newest_seen = 0

    def current(self) -> Release:
        """Return the latest release. Numbers are contiguous, so an exponential search avoids listing the manifests."""
        latest_number, step = self._newest_seen, 1
        while step:
            if files.exists(self.spark, self._manifest_path(latest_number + step)):
                latest_number = latest_number + step
                step = 2 * step
            else:
                step //= 2
        self._newest_seen = latest_number
        return self.release(latest_number) if latest_number else Release(self)

    def release(self, number: int) -> Release:
        """Load a release by number. Earlier releases remain readable."""
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(number)))
        tables = {
            name: StoredTable(
                StructType.fromJson(entry["schema"]),
                entry["comment"],
                tuple(Part(**part) for part in entry["parts"]),
            )
            for name, entry in manifest["tables"].items()
        }
        return Release(
            self,
            number,
            tables,
            manifest["notes"],
            manifest.get("tag") or short_hash(self.path),
        )

    def publish(self, release: Release) -> Release:
        """Make a release visible. Fails if another writer has taken its number."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "comment": table.comment,
                "parts": [*map(asdict, table.parts)],
            }
            for name, table in release.tables.items()
        }
        manifest = json.dumps(
            {"tag": release.tag, "tables": tables, "notes": release.notes}, indent=1
        )
        try:
            files.create_text_file(
                self.spark, self._manifest_path(release.number), manifest
            )
        except FileExistsError as error:
            raise PublishError(
                f"another writer has published release {release.number} of {self.path}"
            ) from error
        return release

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List the data folders not referenced by the last `keep` releases, so that an operator can expire them.

        Call this only while no job is writing, because uncommitted folders are listed too.
        """
        if keep < 1:
            raise PublishError("the current release must stay readable")
        latest_number = self.current().number
        referenced_folders = {
            part.folder
            for number in range(max(latest_number - keep, 0), latest_number)
            for table in self.release(number + 1).tables.values()
            for part in table.parts
        }
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }

        def list_children(folder: str) -> list[str]:
            names = files.list_directory(self.spark, f"{self.path}/{folder}")
            return [
                f"{folder}/{name}" for name in names if not name.startswith(("_", "."))
            ]

        output_folders = [
            folder
            for table_folder in list_children("data")
            for folder in list_children(table_folder)
        ]
        candidates = [
            folder
            for output in output_folders
            for folder in (
                list_children(output) if output in referenced_parents else [output]
            )
        ]
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in referenced_folders
        ]

    def location(self, part: Part) -> str:
        return f"{self.path}/{part.folder}"

    def read(self, schema: StructType, parts: Iterable[Part]) -> DataFrame:
        folders = [self.location(part) for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_literal_df(self.spark, [], schema)
        )

    def new_folder(self, name: str) -> str:
        """Generate a unique relative path for a new part of a table."""
        return f"data/{name}/{uuid.uuid4().hex}"

    def write(
        self, name: str, rows: DataFrame, key: str | None = None, **options: str
    ) -> Part:
        """Write rows as a new, unpublished part, recording the range of `key`, an integer column or SQL expression."""
        folder = self.new_folder(name)
        observation = Observation()
        observed_df = rows.observe(observation, _key_range_stats("extent", "true", key))
        observed_df.write.options(**options).parquet(f"{self.path}/{folder}")
        return Part(folder, *observation.get["extent"])

    def write_split(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        partition_column: str,
        partition_values: Sequence[str],
        sort_columns: Sequence[str] = (),
    ) -> dict[str, Part]:
        """Write rows partitioned by `partition_column` in a single pass, with one part for each of `partition_values`."""
        folder = self.new_folder(name)
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *(
                _key_range_stats(
                    value, f"{partition_column} = {quote_literal(value)}", key
                )
                for value in partition_values
            ),
        )
        observed_df.sortWithinPartitions(
            partition_column, *sort_columns, key
        ).write.partitionBy(partition_column).parquet(f"{self.path}/{folder}")
        parts = {
            value: Part(f"{folder}/{partition_column}={value}", *stats)
            for value, stats in observation.get.items()
        }
        for part in parts.values():
            if not part.rows:
                files.make_directory(self.spark, self.location(part))
        return parts

    def write_ranges(
        self, name: str, rows: DataFrame, key: str, range_expr: Column
    ) -> list[Part]:
        """Write one part per distinct value of `range_expr`. See `write` for `key`."""
        folder = self.new_folder(name)
        partitioned_df = rows.withColumn("key_range", range_expr).repartition(
            "key_range"
        )
        partitioned_df = partitioned_df.sortWithinPartitions("key_range", expr(key))
        partitioned_df.write.partitionBy("key_range").parquet(f"{self.path}/{folder}")
        written_df = self.spark.read.schema(partitioned_df.schema).parquet(
            f"{self.path}/{folder}"
        )
        range_stats = (
            written_df.groupBy("key_range")
            .agg(_key_range_stats("extent", "true", key))
            .collect()
        )
        return [
            Part(f"{folder}/key_range={range_id}", *stats)
            for range_id, stats in range_stats
        ]

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/releases/{number:010d}.json"


def _key_range_stats(name: str, condition: str, key: str | None) -> Column:
    """Build an aggregate of the row count, min key and max key for the rows matching a SQL condition."""
    key_expr = (
        f"IF({condition}, {f'`{key}`' if key.isidentifier() else key}, NULL)"
        if key
        else "CAST(NULL AS BIGINT)"
    )
    return expr(
        f"struct(count_if({condition}), min({key_expr}), max({key_expr})) AS `{name}`"
    )
