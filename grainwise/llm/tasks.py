"""Run vectorised Python over whole texts inside Spark tasks, in Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainwise import files
from grainwise.session import new_scratch_path

# Intermediate arrays are roughly 10x the size of the input text, so this bounds Python worker memory.
SLICE_BYTES = 3 << 20

BatchColumns = Sequence[pa.Array | np.ndarray | list]

_shipped_apps: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so current and future executors can import it without installing it."""
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).resolve().parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}/{package_dir.name}-library.zip"
        files.create_binary_file(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_apps.add(spark.sparkContext.applicationId)


def to_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one array or list per field, cast to the types in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply `transform`, which yields columns in `schema` order, via `mapInArrow`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused across tasks, so avoid the default pool, which retains freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in transform(batches):
            yield to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def select_texts(docs: DataFrame, *extra_columns) -> DataFrame:
    """Select `doc_id`, `text` (with nulls replaced by empty strings) and `extra_columns`."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most `max_size`. An oversized element gets its own slice."""
    offsets, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", finer: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `SLICE_BYTES / finer` bytes of `column`, or a single oversized row."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in split_by_size(
                pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES // finer
            )
        )


def map_texts(
    texts_df: DataFrame,
    transform: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each size-limited batch of a DataFrame returned by `select_texts`."""
    return map_batches(
        texts_df, lambda batches: map(transform, slice_batches(batches)), schema
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_bounds(sizes)[run_indices],
    )
