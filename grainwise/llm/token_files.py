"""Write a corpus as bit-packed token ids sorted by document id, and read it back.

A token folder contains `shards/`, in the `token_shards` format, and `manifest/`, a Parquet table with one
row per shard. Each task attempt writes to unique file names, and only the attempt that Spark commits is
recorded in the manifest, so readers never see partial output from a lost executor. The folder must be on
storage accessible to both Spark and pyarrow: a shared file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from grainwise import files
from grainwise.llm.tasks import BatchColumns, map_batches, slice_batches, select_texts
from grainwise.llm.token_shards import (
    ShardReader,
    ShardWriter,
    bit_width_for_vocabulary,
)
from grainwise.llm.tokenizing import TokenizerFile, open_tokenizer
from grainwise.session import materialize

_SHARDS_SCHEMA = "range int, part int, file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_READ_BATCH_SIZE = 1 << 20


def ids_as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the token ids between each pair of consecutive offsets as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenise each `text` in full, append `eos_id`, and write the token ids in ascending `doc_id` order.

    Null text is treated as empty and produces only the EOS token. Rows with a null `doc_id` sort first. Rows
    with a duplicate `doc_id` are all written, ordered by text. Empty input produces an empty manifest.

    Args:
        folder: output directory, which must not already contain a manifest.
        shard_tokens: soft limit on tokens per shard. A task rolls over to a new shard after the batch that reaches it.

    Returns:
        The manifest: `file`, `first_doc_id`, `last_doc_id`, `n_tokens`, and `start`, the total number of tokens in
        all preceding shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_directory(spark, f"{folder}/shards")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_path)
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        partition_id = TaskContext.get().partitionId()
        remaining_batches = slice_batches(batches)
        for shard_index, first_batch in enumerate(remaining_batches):
            tokenizer = open_tokenizer(tokenizer_broadcast.value)
            shard_name = (
                f"shards/{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            )
            writer = ShardWriter(
                f"{folder}/{shard_name}",
                bit_width_for_vocabulary(max(tokenizer.vocabulary_size, eos_id + 1)),
            )
            for batch in chain([first_batch], remaining_batches):
                ids, offsets = tokenizer.encode(batch["text"], eos_id)
                writer.append(batch["doc_id"], ids, np.diff(offsets))
                if writer.n_tokens >= shard_tokens:
                    break
            doc_ids = writer.finish().tolist() or [None]
            yield [partition_id], [shard_index], [shard_name], doc_ids[:1], doc_ids[
                -1:
            ], [writer.n_tokens]

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = materialize(map_batches(sorted_docs, write_shards, _SHARDS_SCHEMA))
    # An unpartitioned window is safe here: there is one row per shard, not per document.
    preceding_window = Window.orderBy("range", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    )
    manifest.drop("range", "part").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder into a DataFrame with one row per document.

    The columns are `doc_id`, `start` (the document's global token offset), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with ShardReader(f"{folder}/{entry['file']}") as reader:
                batch_starts = np.searchsorted(
                    reader.bounds, np.arange(0, reader.bounds[-1], _READ_BATCH_SIZE)
                )
                batch_bounds = np.unique([*batch_starts, len(reader.doc_ids)])
                for start, stop in zip(batch_bounds, batch_bounds[1:], strict=False):
                    offsets = reader.bounds[start : stop + 1]
                    ids = ids_as_binary(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield reader.doc_ids[start:stop], entry["start"] + offsets[
                        :-1
                    ], np.diff(offsets), ids

    # Set the partition count explicitly, or AQE would coalesce the tiny manifest rows into one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        spark.read.parquet(f"{folder}/manifest")
        .select("file", "start")
        .repartition(num_partitions)
    )
    return map_batches(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
