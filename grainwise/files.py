"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, as required by the catalog."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> set[str]:
    """Return the relative paths in `names` that exist under `folder`."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return {name for name in names if fs.exists(path_class(hadoop_path, name))}


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def compute_path_signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the name, size and modification time of every data file at or under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
    # Spark lists large directories in parallel and does not read file contents for these metadata columns.
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def make_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/grainwise-{uuid.uuid4().hex}"
    make_directory(spark, temp_dir)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_binary_file(spark, path, text.encode())


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raises FileExistsError if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)
