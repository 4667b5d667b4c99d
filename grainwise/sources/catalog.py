"""Register tables and views in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from grainwise import files
from grainwise.functions.text import quote_literal


def define_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    paths: Sequence[str],
    comment: str,
    refresh: bool,
) -> None:
    """Register Parquet files under `name` without modifying them. The name must never have referred to other files.

    `name` is a view over an external table, so an INSERT cannot bypass validation and the manifest.
    Set `refresh` if files may have been added since the table was registered.
    """
    namespace, _, table_name = name.rpartition(".")
    external_table = f"{namespace}._files_of_{table_name}"
    location = quote_literal(_to_location_glob(spark, paths))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}) USING parquet LOCATION {location}"
    )
    if refresh:
        spark.sql(f"REFRESH TABLE {external_table}")
    define_view(spark, name, f"SELECT * FROM {external_table}", comment, replace=False)


def _to_location_glob(spark: SparkSession, paths: Sequence[str]) -> str:
    """Combine multiple paths into one glob, because a catalog table has a single location."""
    if len(paths) == 1:
        return files.qualify_path(spark, paths[0])
    common_prefix = posixpath.commonprefix(list(paths)).rpartition("/")[0] + "/"
    return (
        common_prefix
        + "{"
        + ",".join(path.removeprefix(common_prefix) for path in paths)
        + "}"
    )


def define_view(
    spark: SparkSession, name: str, query: str, comment: str, replace: bool
) -> None:
    create_clause = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    spark.sql(f"{create_clause} {name} COMMENT {quote_literal(comment)} AS {query}")


@contextmanager
def using(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Temporarily set the current database to `namespace`, so unqualified table names resolve there."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
