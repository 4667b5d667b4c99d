"""Ingest a table as a stream, processing each distinct row exactly once however late its duplicates arrive.

A watermark cannot guarantee that, so state is kept in a table rather than executor memory: a journal of
the rows ingested so far. Each micro-batch is deduplicated against the journal and validated, and then the
journal, quarantine and summary are published atomically as one release. A batch that is replayed after a
crash finds either all of its rows in the journal or none of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from grainwise import files
from grainwise.errors import ExtractError, PublishError
from grainwise.model import Dataset, Repeats, Table
from grainwise.operators.joins import equi_join
from grainwise.operators.key_ranges import compute_key_ranges
from grainwise.operators.spread import repartition_for_grouping
from grainwise.plans.screening import (
    build_empty_quarantine,
    get_quarantine_name,
    write_valid_and_rejected,
)
from grainwise.sources.conform import conform_to_schema
from grainwise.sources.store import Release, Store, StoredTable
from grainwise.streaming.upsert import IncrementalAggregate, upsert

FILES_PER_BATCH = 1000

# When a journal has more parts than this, the smaller half are compacted into one.
MAX_PARTS = 64


@dataclass(frozen=True)
class Feed:
    """Configuration for the streaming ingestion of one table.

    Attributes:
        arrival_key: an id that roughly increases over time. Only the journal key ranges that
            overlap a batch's ids are scanned for duplicates.
        where: a row filter; excluded rows are neither stored nor quarantined.
        check: sets `reject_reason` on new rows; also receives the pre-shuffle batch as a probe.
    """

    name: str
    dataset: Dataset
    table: Table
    arrival_key: str
    where: Column | None = None
    check: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    summary: IncrementalAggregate | None = None

    def read(self, release: Release) -> DataFrame:
        """Read the feed's output table: its summary if it has one, otherwise its valid rows."""
        return release.read((self.summary or self.table).name)


def start_stream(
    store: Store,
    root: str,
    feed: Feed,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start streaming the table's Parquet extract into `store`, resuming from its checkpoint if there is one.

    If `every` is set to a trigger interval such as "1 minute", the query keeps polling for new files.
    Otherwise it stops after processing all available files.
    """
    release = store.current()
    if release.number and release.notes.get("feed") != feed.name:
        raise PublishError(
            f"{store.path} holds the tables of another job; give {feed.name} a folder of its own"
        )
    extract_name = f"{feed.dataset.full_name(feed.table)}.parquet"
    if not files.exists(store.spark, f"{root}/{extract_name}"):
        raise ExtractError(f"there is no {extract_name} under {root}")
    # The file source requires a directory or a glob; using a glob also supports single-file extracts.
    source_glob = f"{root}/{{{extract_name}}}"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        store.spark.readStream.schema(feed.table.extract_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files that are more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(source_glob)
        .writeStream.foreachBatch(
            lambda batch, _: process_micro_batch(store, feed, batch)
        )
        .option("checkpointLocation", f"{store.path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def process_available(
    store: Store, root: str, feed: Feed, files_per_batch: int = FILES_PER_BATCH
) -> Release:
    """Process all available files and return the resulting release."""
    start_stream(store, root, feed, files_per_batch=files_per_batch).awaitTermination()
    if not store.current().number:
        process_micro_batch(store, feed, store.read(feed.table.extract_schema, []))
    return store.current()


def process_micro_batch(store: Store, feed: Feed, batch: DataFrame) -> None:
    """Deduplicate, validate and commit one micro-batch. Idempotent: replaying a batch changes no table."""
    table, release = feed.table, store.current()
    journal = release.tables.get(table.name, StoredTable(table.schema, table.grain))
    quarantine = release.tables.get(
        get_quarantine_name(table), build_empty_quarantine(table)
    )

    incoming_df = conform_to_schema(
        batch if feed.where is None else batch.filter(feed.where), table
    )
    dedup_keys = table.columns if table.repeats == Repeats.ANYTHING else [table.key]
    new_df = repartition_for_grouping(incoming_df, dedup_keys).dropDuplicates(
        dedup_keys
    )
    if journal.parts or quarantine.parts:
        existing_df = _read_duplicate_candidates(
            store, feed.arrival_key, incoming_df, journal, quarantine
        ).select(*dedup_keys)
        new_df = equi_join(
            new_df, existing_df, dedup_keys, "left_anti", nulls_match=True
        )
    if feed.check:
        new_df = feed.check(new_df, incoming_df)
    valid_part, rejected_part = write_valid_and_rejected(
        store, table, new_df, feed.arrival_key
    )

    tables = {
        table.name: journal.adding([valid_part]),
        get_quarantine_name(table): quarantine.adding([rejected_part]),
    }
    tables = {
        name: _compact_small_parts(store, name, stored, feed.arrival_key)
        for name, stored in tables.items()
    }
    if feed.summary:
        tables[feed.summary.name] = upsert(
            release,
            feed.summary,
            store.read(table.schema, [valid_part]),
            valid_part.rows,
        )
    release.update_with(tables, feed=feed.name)


def _read_duplicate_candidates(
    store: Store,
    key: str,
    incoming_df: DataFrame,
    journal: StoredTable,
    quarantine: StoredTable,
) -> DataFrame:
    """Read the previously ingested rows, valid or rejected, that fall within this batch's key ranges."""
    key_ranges = compute_key_ranges(incoming_df, key)
    existing_parts = (*journal.parts, *quarantine.parts)
    candidate_parts = [
        part
        for part in existing_parts
        if key_ranges.has_null or key_ranges.overlap(part.low, part.high)
    ]
    return store.read(journal.schema, candidate_parts).filter(
        key_ranges.contain(key, nulls_match=True)
    )


def _compact_small_parts(
    store: Store, name: str, stored: StoredTable, key: str
) -> StoredTable:
    if len(stored.parts) <= MAX_PARTS:
        return stored
    parts_by_size = sorted(stored.parts, key=lambda part: part.rows)
    small_parts = parts_by_size[: MAX_PARTS // 2 + 1]
    large_parts = parts_by_size[MAX_PARTS // 2 + 1 :]
    compacted_part = store.write(
        name, store.read(stored.schema, small_parts).sortWithinPartitions(key), key
    )
    return replace(stored, parts=(*large_parts, compacted_part))
