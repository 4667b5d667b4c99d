"""Extract subsets of the retail dataset by following its foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grainwise.datasets.retail import RETAIL
from grainwise.errors import DeclarationError
from grainwise.model import Table
from grainwise.operators.joins import lookup
from grainwise.operators.reshape import with_labels, union_by_position
from grainwise.plans.load import get_or_load_release
from grainwise.plans.lookups import lookup_by_foreign_key
from grainwise.plans.subset import build_row_inventory, write_subset
from grainwise.session import run_in_parallel, materialize, new_scratch_path
from grainwise.sources.tables import open_dataset


def extract_orders(
    spark: SparkSession,
    root: str,
    date_prefix: str = "2025-06-",
    target: str | None = None,
) -> DataFrame:
    """Write selected orders, their lines and all referenced rows as a standalone delivery, and list its rows.

    An order is selected if its date string starts with `date_prefix`. No row is rejected or modified, so a row is an
    `orphan` in the extract only if it is one in the input. `target` is a new directory (default: scratch space).
    """
    retail = open_dataset(spark, root, RETAIL)
    orders = materialize(
        retail.rows("orders", where=col("order_date").startswith(str(date_prefix)))
    )
    lines = lookup(
        retail.delivered("order_items"),
        orders.select("order_id"),
        "order_id",
        "left_semi",
    ).distinct()
    return build_row_inventory(
        write_subset(
            retail,
            {"orders": orders, "order_items": lines},
            target or new_scratch_path(spark),
        )
    )


def look_up_children(
    spark: SparkSession, root: str, keys: Mapping[str, Sequence[int]] | None = None
) -> DataFrame:
    """Return the published rows that reference the given parent keys, for each foreign key.

    `keys` maps a foreign key column to the parent keys to look up. By default, each column's minimum and
    maximum values are used. `root` is either a warehouse, ideally loaded with `for_lookups`, or a directory of
    extracts, which are first published to scratch space in that layout.
    """
    foreign_keys = [
        (table, field.name) for table in RETAIL.tables for field in table.foreign_keys
    ]
    if unknown_columns := set(keys or ()) - {column for _, column in foreign_keys}:
        raise DeclarationError(
            f"{RETAIL.name} has no foreign key {sorted(unknown_columns)}"
        )
    release = get_or_load_release(spark, root, RETAIL.name, for_lookups=True)

    def fetch_children(foreign_key: tuple[Table, str]) -> DataFrame:
        table, column = foreign_key
        min_max_df = release.read(table.name).agg(F.min(column), F.max(column))
        parent_keys = min_max_df.first() if keys is None else keys.get(column, ())
        children = (
            lookup_by_foreign_key(release, table, column, parent_keys)
            .select(table.key, column)
            .toDF("row_key", "parent_key")
        )
        return with_labels(
            children, table_name=RETAIL.full_name(table), column_name=column
        )

    return union_by_position(run_in_parallel(spark, fetch_children, foreign_keys))
