"""Helpers for writing small extracts and comparing results against reference SQL queries."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from grainwise.datasets import DATASETS
from grainwise.operators.skew import HOT_KEY_ROWS_CONF

TABLES = {
    dataset.full_name(table): table for dataset in DATASETS for table in dataset.tables
}
LATER_TABLES = {
    f"later_{name}": table
    for name, table in TABLES.items()
    if name.startswith("ledger_")
}

# Force small inputs through the large-data code paths: shuffle joins, hot key splitting and many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_CONF: "2",
}


def get_generated_tables_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as "sf0.01"."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to one Parquet file using the table's extract schema. Decimals may be passed as strings."""
    schema = to_arrow_schema((TABLES | LATER_TABLES)[table_name].extract_schema)
    records = [
        {
            field.name: (
                Decimal(value)
                if pa.types.is_decimal(field.type) and value is not None
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extracts(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write extracts for all twelve tables, plus a later ledger snapshot. Omitted tables are written empty."""
    assert set(rows) <= set(TABLES | LATER_TABLES)
    for name in TABLES | LATER_TABLES:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, ()))
    return str(folder)


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}; {len(missing)} missing: {missing[:4]}"


def query_duckdb(root: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet extracts under `root`. Each extract may be a file or a directory."""
    with duckdb.connect() as connection:
        for name in TABLES | LATER_TABLES:
            path = Path(root) / f"{name}.parquet"
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, root: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = query_duckdb(root, query)

    def get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_same_rows(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
