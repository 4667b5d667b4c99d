"""Test that stored tables are unaffected by arrival order, batch boundaries, crashes and replays."""

import os
import random
from collections import Counter

import pytest

from grainwise import ExtractError, PublishError
from grainwise.registry import get_reference_sql
from grainwise.session import create_literal_df
from grainwise.sources.store import Store
from grainwise.streaming import feed, jobs, upsert
from grainwise.streaming.feed import (
    process_available,
    start_stream,
    process_micro_batch,
)
from tests.awkward import EDGE_CASE_ROWS
from tests.support import assert_matches_sql, to_multiset, write_rows

STREAMS = [
    (jobs.stream_checked_ledger, "ledger_transactions"),
    (jobs.stream_daily_signed_amounts, "ledger_transactions"),
    (jobs.stream_customer_revenue, "retail_order_items"),
    (jobs.stream_appointment_state, "clinic_appointment_events"),
]


class IncrementalDelivery:
    """Edge-case extracts in which one table arrives incrementally, as three files of randomly ordered rows."""

    def __init__(self, folder, streamed_table):
        self.root = str(folder)
        self._streamed = streamed_table
        self._folder = folder / f"{streamed_table}.parquet"
        self._folder.mkdir(parents=True)
        for name in set(EDGE_CASE_ROWS) - {streamed_table}:
            write_rows(folder / f"{name}.parquet", name, EDGE_CASE_ROWS[name])
        self._rows = random.Random(0).sample(
            EDGE_CASE_ROWS[streamed_table], k=len(EDGE_CASE_ROWS[streamed_table])
        )

    def send(self, file_index):
        path = self._folder / f"{file_index}.parquet"
        write_rows(
            self._folder / ".draft", self._streamed, self._rows[file_index % 3 :: 3]
        )
        return (self._folder / ".draft").rename(path)


def create_events_df(spark, minute, appointment_ids):
    rows = [
        (None, key, "created", f"2025-01-01 10:{minute:02}", None)
        for key in appointment_ids
    ]
    return create_literal_df(spark, rows, jobs.APPOINTMENT_EVENTS.extract_schema)


def test_rejected_rows_are_quarantined_once_and_parts_are_compacted(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(feed, "MAX_PARTS", 2)
    delivery = IncrementalDelivery(tmp_path / "in", "ledger_transactions")
    for file_index in range(4):
        delivery.send(file_index)
    ledger_feed = jobs.validated_ledger_feed(spark, delivery.root)
    release = process_available(
        Store(spark, warehouse), delivery.root, ledger_feed, files_per_batch=1
    )
    assert release.number == 4 and len(release.table("transactions").parts) == 2
    assert_matches_sql(
        release.read("transactions"),
        delivery.root,
        get_reference_sql(jobs.stream_checked_ledger),
    )
    reason_counts = to_multiset(
        release.read("transactions_quarantine").select("reject_reason")
    )
    assert reason_counts == {("missing_value",): 7, ("orphan",): 2}


def test_stream_fails_when_source_extract_is_missing(spark, tmp_path):
    with pytest.raises(ExtractError, match="ledger_transactions"):
        jobs.stream_daily_signed_amounts(spark, str(tmp_path))


def test_two_feeds_cannot_share_a_target(spark, sample, warehouse):
    jobs.stream_checked_ledger(spark, sample, warehouse)
    with pytest.raises(PublishError, match="another job"):
        jobs.stream_daily_signed_amounts(spark, sample, warehouse)


def test_upsert_keeps_one_row_per_key_and_rewrites_only_affected_ranges(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert, "RANGE_ROWS", 10)
    store = Store(spark, warehouse)
    state_feed = jobs.appointment_state_feed()
    expected_counts = Counter()
    batch_folders = []
    for minute, appointment_ids in enumerate(
        [range(0, 60, 2), [4], [-5, 58, 99], range(20, 40)]
    ):
        process_micro_batch(
            store, state_feed, create_events_df(spark, minute, appointment_ids)
        )
        expected_counts.update(appointment_ids)
        release = store.current()
        stored_df = release.read("appointment_state").select(
            "appointment_id", "event_count"
        )
        assert sorted(stored_df.collect()) == sorted(expected_counts.items())
        parts = release.table("appointment_state").parts
        assert max(part.rows for part in parts) <= 10
        batch_folders.append({part.folder for part in parts})
    assert len(batch_folders[0]) > 4
    assert [
        len(before - after)
        for before, after in zip(batch_folders, batch_folders[1:3], strict=False)
    ] == [1, 2]


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    delivery = IncrementalDelivery(tmp_path / "in", "ledger_transactions")
    store = Store(spark, warehouse)
    query = start_stream(
        store, delivery.root, jobs.daily_amounts_feed(), every="200 milliseconds"
    )
    try:
        for file_index in range(2):
            delivery.send(file_index)
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = jobs.daily_amounts_feed().read(store.current())
    assert_matches_sql(
        stored_df, delivery.root, get_reference_sql(jobs.stream_daily_signed_amounts)
    )
