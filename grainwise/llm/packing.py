"""Pack documents into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending chunks together with the gaps (free space) of the open sequences, largest
first. A chunk's best fit is its successor: the nearest preceding gap not taken by a larger chunk. Define a
row's level by a running sum that adds one per gap and subtracts one per chunk. The successor is then the
previous row at the same level, so chunks competing for a gap are assigned in rank order and every match is
found by a window partitioned by level. The largest unmatched chunks then open new sequences, the gaps are
updated, and the next pass begins.

A level holds at most two rows per size, and a sequence at most `capacity` chunks, so no task grows with the
corpus even if all documents have the same length. The number of passes is logarithmic in `capacity`.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from grainwise.llm.tasks import (
    BatchColumns,
    sizes_to_bounds,
    map_texts,
    positions_in_runs,
    select_texts,
)
from grainwise.llm.token_files import ids_as_binary
from grainwise.llm.tokenizing import TokenizerFile, open_tokenizer
from grainwise.operators.numbering import with_row_number
from grainwise.session import materialize_with_aggregate, create_literal_df

_RUNS_SCHEMA = "size bigint, is_piece boolean, level_shift bigint, rank_shift bigint, first_sequence bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split only documents that exceed `capacity`.

    Every chunk of a document except the first has exactly `capacity` tokens. Null text is treated as empty
    and yields only the EOS token. Duplicate rows and rows with a null `doc_id` are processed normally.

    Returns:
        `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length`, and `ids`
        as little-endian unsigned 32-bit integers.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_path)
    )

    def chunk_batch(batch: pa.RecordBatch) -> BatchColumns:
        ids, doc_bounds = open_tokenizer(tokenizer_bc.value).encode(
            batch["text"], eos_id
        )
        num_full_chunks, remainders = np.divmod(np.diff(doc_bounds) - 1, capacity)
        doc_indices, chunk_indices = positions_in_runs(num_full_chunks + 1)
        lengths = np.where(chunk_indices == 0, remainders[doc_indices] + 1, capacity)
        chunk_bounds = sizes_to_bounds(lengths)
        return (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_bounds[:-1] - doc_bounds[doc_indices],
            lengths,
            ids_as_binary(ids, chunk_bounds),
        )

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that rows are packed contiguously by `length`.

    Existing columns with those two names are replaced, and all others are preserved. Chunks of equal length are
    assigned in input order. A row whose length is null or outside 1 to `capacity` cannot be packed and gets nulls.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    size = col("size")
    keyed = chunks.select(
        monotonically_increasing_id().alias("id"),
        col("length").cast("bigint").alias("size"),
        struct(*(chunks[f"`{name}`"] for name in passthrough_cols)).alias("row"),
    )
    is_partial = size.between(1, capacity - 1)
    # Materialize first so that the generated ids are stable across retries.
    keyed, max_pending_size = materialize_with_aggregate(
        keyed, F.max(when(is_partial & (2 * size <= capacity), size))
    )

    # Two chunks over half the capacity cannot share a sequence, so each opens its own. These get even sequence ids.
    opens_sequence = (2 * size > capacity) & (size <= capacity)
    own_sequence_id = 2 * col("id")
    gaps = keyed.filter(opens_sequence & is_partial).select(
        own_sequence_id.alias("id"), (capacity - size).alias("size")
    )
    pending = keyed.filter(~opens_sequence & is_partial).select("id", "size")
    placements = [
        create_literal_df(
            chunks.sparkSession, [], "id bigint, sequence_id bigint, offset bigint"
        )
    ]
    num_sequences = 0
    while max_pending_size:
        pass_result, num_sequences = _run_packing_pass(
            pending, gaps, capacity, max_pending_size, num_sequences
        )
        is_pending = col("sequence_id").isNull()
        pass_result, max_pending_size = materialize_with_aggregate(
            pass_result, F.max(when(is_pending, size))
        )
        placements.append(
            pass_result.filter(~is_pending & (size > 0)).select(
                "id", "sequence_id", "offset"
            )
        )
        pending = pass_result.filter(is_pending).select("id", "size")
        gaps = pass_result.filter(col("gap") > 0).select(
            col("sequence_id").alias("id"), col("gap").alias("size")
        )

    return keyed.join(reduce(DataFrame.union, placements), "id", "left").select(
        "row.*",
        when(opens_sequence, own_sequence_id)
        .otherwise(col("sequence_id"))
        .alias("sequence_id"),
        when(opens_sequence, 0).otherwise(col("offset")).alias("offset"),
    )


def _run_packing_pass(
    pending: DataFrame,
    gaps: DataFrame,
    capacity: int,
    max_pending_size: int,
    num_sequences: int,
) -> tuple[DataFrame, int]:
    """Match chunks to gaps, open sequences for the largest unmatched chunks, and compute the remaining gaps.

    Returns the output of `_assign_offsets` and the number of sequences opened by all passes so far.
    """
    # Replicate a gap once for each of the largest pending chunks it can hold, and at least once.
    gap_slots = explode(
        sequence(lit(1), greatest(lit(1), expr(f"size div {max_pending_size}")))
    )
    combined = gaps.select("id", "size", lit(False).alias("is_piece"), gap_slots).drop(
        "col"
    )
    combined = combined.union(pending.withColumn("is_piece", lit(True)))
    combined = with_row_number(
        combined, [desc("size"), col("is_piece"), col("id")], start=0
    )
    runs, num_sequences = _describe_runs(
        combined, capacity, max_pending_size, num_sequences
    )

    is_chunk = col("is_piece")
    position = col("position")
    level = col("level_shift") + when(is_chunk, -position).otherwise(position)
    level_window = Window.partitionBy("level").orderBy("position")
    # Safe to broadcast: `runs` has at most two rows per size.
    matched = combined.join(broadcast(runs), ["size", "is_piece"]).withColumn(
        "level", level
    )
    matched = matched.withColumns(
        {
            "successor": lag(struct("id", "size")).over(level_window),
            "is_taken": lead("id").over(level_window).isNotNull(),
        }
    )
    # Each unmatched chunk reaches a new minimum level, so its level gives its rank among the unmatched chunks.
    new_sequence_id = 1 + 2 * expr(
        f"first_sequence + (rank_shift - level) div ({capacity} div size)"
    )
    sequence_id = when(is_chunk, coalesce("successor.id", new_sequence_id)).otherwise(
        col("id")
    )
    free_space = when(is_chunk, coalesce("successor.size", lit(capacity))).otherwise(
        col("size")
    )
    assigned = matched.filter(is_chunk | ~col("is_taken")).select(
        "id",
        when(is_chunk, col("size")).otherwise(0).alias("size"),
        sequence_id.alias("sequence_id"),
        free_space.alias("room"),
    )
    return _assign_offsets(assigned, capacity), num_sequences


def _describe_runs(
    df: DataFrame, capacity: int, max_pending_size: int, num_sequences: int
) -> tuple[DataFrame, int]:
    """For each sorted run of equal (`size`, `is_piece`), compute offsets mapping position to level and new sequence.

    Unmatched chunks with the same `capacity // size` are grouped into new sequences by rank. Only chunks close
    to `max_pending_size` open sequences, because smaller ones may still fit in the gaps left by this pass.
    """
    run_counts = df.groupBy("size", "is_piece").count().collect()
    max_chunks_per_sequence = (
        capacity // max_pending_size + (capacity // max_pending_size) ** 2 // 16
    )
    runs, position, level, min_level = [], 0, 0, 0
    chunks_per_sequence = first_rank = first_sequence = 0
    for size, is_chunk, count in sorted(
        run_counts, key=lambda run: (-run["size"], run["is_piece"])
    ):
        if is_chunk:
            if capacity // size != chunks_per_sequence:
                chunks_per_sequence = capacity // size
                first_rank = -min_level
                first_sequence = num_sequences
            opens_sequence = chunks_per_sequence <= max_chunks_per_sequence
            runs.append(
                (
                    size,
                    True,
                    level + position,
                    -first_rank,
                    first_sequence if opens_sequence else None,
                )
            )
            level -= count
            min_level = min(min_level, level)
            if opens_sequence:
                num_sequences = (
                    first_sequence - (min_level + first_rank) // chunks_per_sequence
                )
        else:
            runs.append((size, False, level + 1 - position, None, None))
            level += count
        position += count
    return create_literal_df(df.sparkSession, runs, _RUNS_SCHEMA), num_sequences


def _assign_offsets(assigned: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets in each sequence's free space (`room`), with the remaining `gap` on its last row.

    A row of size zero represents an unmatched gap, and a row with a null `sequence_id` a pending chunk.
    """
    has_sequence = col("sequence_id").isNotNull()
    sequence_window = Window.partitionBy(
        "sequence_id", when(~has_sequence, col("id"))
    ).orderBy(desc("size"), "id")
    remaining = col("room") - F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last = lead("id").over(sequence_window).isNull()
    offset = (capacity - remaining - col("size")).alias("offset")
    return assigned.select(
        "id",
        "size",
        "sequence_id",
        offset,
        when(has_sequence & is_last, remaining).alias("gap"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` and the `offsets` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
