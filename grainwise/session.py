"""Spark session utilities: configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainwise import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "grainwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Jobs also run on any caller-provided session."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.ui.enabled": "false",
        # A load runs dozens of stages. These three settings reduce planning and compilation time per stage.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grainwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the cluster's checkpoint directory, valid until the application ends.

    Each application creates its own subdirectory, and only that subdirectory is cleaned up.
    """
    with _scratch_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = files.make_temp_directory(spark, checkpoint_dir)
    return f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space as Parquet and read it back, so it is computed only once.

    The result survives executor loss. Unlike a checkpoint, it is also compressed, supports column
    pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_path)
    _materialized[materialized_df] = scratch_path
    return materialized_df


def discard_materialized(stored: DataFrame) -> None:
    """Delete the scratch files of a `materialize` result that will not be read again.

    Only directories created by `materialize` in this application are deleted. This is a no-op for other DataFrames.
    """
    if scratch_path := _materialized.pop(stored, None):
        fs, hadoop_path = files.resolve_hadoop_path(stored.sparkSession, scratch_path)
        fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete the shuffle files of finished writes, otherwise kept until the next GC."""
    spark.sparkContext._jvm.System.gc()
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str | None:
    """Release the JVM's freed native memory to the OS. Returns the JVM's report, or None if unsupported.

    Planning many jobs causes heavy JIT compilation, and the C allocator retains the compilers' memory after it is freed.
    """
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java
    management = gateway.jvm.javax.management
    with suppress(Py4JError, PySparkException):
        mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
        arguments = gateway.new_array(java.lang.Object, 4)
        arguments[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Py4J cannot access the server's implementation class, so call it by reflection through its interface.
        methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
        return next(
            method for method in methods if method.getName() == "invoke"
        ).invoke(mbean_server, arguments)
    return None


def materialize_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the result with the value of `aggregate`, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as parameters. Spark plans it as a local relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class JobPool(ThreadPoolExecutor):
    """Thread pool for independent Spark actions. Threads inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int) -> None:
        super().__init__(max_workers=max(size, 1))
        self._spark = spark

    def submit(
        self, action: Callable[..., Any], /, *args: Any, **kwargs: Any
    ) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Any], Any], items: Sequence[Any]
) -> list[Any]:
    """Run `action` on all items concurrently and return the results in input order."""
    with JobPool(spark, len(items)) as pool:
        return list(pool.map(action, items))
