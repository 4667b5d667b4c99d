"""Load a single table under strict typing alone. Keys and required columns are not checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from grainwise.model import Table
from grainwise.operators.gates import require_no_violations
from grainwise.plans.screening import (
    build_empty_quarantine,
    get_quarantine_name,
    write_valid_and_rejected,
)
from grainwise.sources.conform import (
    COLUMN,
    EXCERPT_CHARACTERS,
    REASON,
    RECORD,
    conform_to_schema,
)
from grainwise.sources.store import Release, Store, StoredTable


def load_typed(
    store: Store, table: Table, raw_df: DataFrame, strict: bool = False
) -> Release:
    """Publish the rows that conform to the table's column types, including duplicates, and quarantine the rest.

    With `strict`, any invalid value or malformed record raises IntegrityError and nothing is published.
    """
    release = store.current()
    valid_part, rejected_part = write_valid_and_rejected(
        store, table, conform_to_schema(raw_df, table), table.key
    )
    quarantine = build_empty_quarantine(table).adding([rejected_part])
    if strict and quarantine.rows:
        excerpt = substring(RECORD, 1, EXCERPT_CHARACTERS).alias(RECORD)
        examples = store.read(quarantine.schema, quarantine.parts).select(
            REASON, COLUMN, excerpt
        )
        require_no_violations(
            examples, f"{quarantine.rows} records do not fit {table.name}"
        )
    stored_table = StoredTable(table.schema, table.grain, (valid_part,))
    return release.update_with(
        {table.name: stored_table, get_quarantine_name(table): quarantine}
    )
