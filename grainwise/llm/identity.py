"""Build document keys that tolerate null or duplicate ids, and protect input columns from name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_FIELD = "document struct<id: bigint, version: bigint>"


def document() -> Column:
    """Return the composite key column `document`, which sorts by `doc_id` (nulls last), then by a hash of `text`.

    Rows with the same key are duplicates of the same document.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("id"),
        xxhash64(coalesce("text", lit(""))).alias("version"),
    ).alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Add the `document` key and nest all input columns in a `row` struct to avoid collisions with intermediate columns."""
    return docs.select(document(), struct("*").alias("row"))
