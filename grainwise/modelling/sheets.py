"""Normalize two common flat exports: a bank statement and an order sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from grainwise.modelling.decomposition import Entity, decompose
from grainwise.operators.joins import lookup
from grainwise.operators.reshape import with_labels, union_by_name
from grainwise.sources.store import Store

STATEMENT_ENTITIES = (
    Entity("account", ("account_id",), ("customer_name", "account_type")),
    Entity("transaction", ("transaction_id",), ("account_id", "amount", "status")),
)

# The billed price stays on the order line because it does not depend on the product alone.
ORDER_SHEET_ENTITIES = (
    Entity("customer", ("customer_name",), new_key="customer_id"),
    Entity("category", ("category_name",), new_key="category_id"),
    Entity("product", ("product_id",), ("product_name", "category_name")),
    Entity("order", ("order_id",), ("order_date", "customer_name")),
    Entity("line", ("order_id", "product_id"), ("quantity", "unit_price")),
)

# Maps the columns of each order sheet table to the columns of the unioned overview.
_OVERVIEW_COLUMN_MAPPING = {
    "customer": {"customer_id": "id", "customer_name": "label"},
    "category": {"category_id": "id", "category_name": "label"},
    "product": {"product_id": "id", "category_id": "ref_id", "product_name": "label"},
    "order": {"order_id": "id", "customer_id": "ref_id", "order_date": "label"},
    "line": {"order_id": "id", "product_id": "ref_id"},
}


def normalize_statement(
    statement_df: DataFrame, target: str | None = None
) -> DataFrame:
    """Write a flat statement as account and transaction tables, and return their union labelled by `entity`.

    If an account has multiple versions, all of them are retained and flagged as a `conflict`.
    """
    release = decompose(
        statement_df, STATEMENT_ENTITIES, Store(statement_df.sparkSession, target)
    )
    accounts_df = release.read("account")
    conflict_flags_df = accounts_df.groupBy("account_id").agg(
        (count("*") > 1).alias("conflict")
    )
    overview_df = union_by_name(
        [
            with_labels(
                lookup(accounts_df, conflict_flags_df, "account_id", nulls_match=True),
                entity="account",
            ),
            with_labels(
                release.read("transaction").withColumn("conflict", lit(False)),
                entity="transaction",
            ),
        ]
    )
    return overview_df.select(
        "entity",
        "account_id",
        "customer_name",
        "account_type",
        "transaction_id",
        "amount",
        "status",
        "conflict",
    )


def normalize_order_sheet(sheet_df: DataFrame, target: str | None = None) -> DataFrame:
    """Write a flat order sheet as five tables, and return their union labelled by `entity`.

    The sheet has no customer or category IDs, so each distinct name gets a surrogate key and records
    with the same name are merged. In the result, `ref_id` is the row's foreign key.
    """
    release = decompose(
        sheet_df, ORDER_SHEET_ENTITIES, Store(sheet_df.sparkSession, target)
    )
    overview_df = union_by_name(
        with_labels(release.read(name).withColumnsRenamed(column_mapping), entity=name)
        for name, column_mapping in _OVERVIEW_COLUMN_MAPPING.items()
    )
    return overview_df.select(
        "entity", "id", "ref_id", "label", "quantity", "unit_price"
    )
