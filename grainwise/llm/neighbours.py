"""Approximate nearest neighbour search by inner product, for query sets and tables of any size.

Each vector is assigned to one inverted (IVF) list of a `VectorIndex`, and each query to the lists it probes.
A list is split into bounded cells and its queries into bounded batches, so a task scans one batch against
one cell (a tile) regardless of data or query skew. A first pass over each query's nearest list sets a score
threshold, which lets the scan of the remaining lists prune nearly every candidate early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from grainwise.llm.tasks import BatchColumns, map_batches, positions_in_runs
from grainwise.llm.vector_index import VectorIndex, VectorBatch, scan_top_k
from grainwise.session import materialize, create_literal_df

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest neighbour search.

    Attributes:
        recall: target fraction of true neighbours in the probed lists, as measured on the sample.
        sigmas: confidence required to prune a candidate, in standard deviations.
        block_width: number of dimensions per column block. One block is read between pruning checks.
        sample_rows: maximum number of vectors used to fit the index. All vectors are indexed.
        cell_rows: approximate maximum number of vectors, and of queries, that a task holds at once.
    """

    recall: float = 0.96
    sigmas: float = 3.0
    block_width: int = 16
    sample_rows: int = 16_384
    cell_rows: int = 8192


DEFAULT_SEARCH_CONFIG = SearchConfig()


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with an id and a finite, non-zero vector without nulls."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    values = list_array.flatten().to_numpy().astype(np.float64)
    if len(values) == len(list_array) * dim:
        return values.reshape(-1, dim)
    padded = np.zeros((len(list_array), dim))
    padded[positions_in_runs(list_array.value_lengths().to_numpy())] = values
    return padded


def _assign_ivf_lists(
    vectors: DataFrame, index_bc: Broadcast, probing: bool
) -> DataFrame:
    """Add a `lists` column: the lists to probe, nearest first, if `probing`, else the list storing the vector."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        index = index_bc.value
        for batch in batches:
            for start in range(0, len(batch), 4 * _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, 4 * _QUERY_BATCH_SIZE)
                directions = index.directions(
                    _to_padded_matrix(chunk["embedding"], len(index.rotation))
                )
                list_ids = (
                    index.nearest_lists(directions)
                    if probing
                    else index.home_lists(directions)[:, None]
                )
                yield *chunk.columns, pa.FixedSizeListArray.from_arrays(
                    list_ids.ravel(), list_ids.shape[1]
                )

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return materialize(
        map_batches(
            vectors,
            assign_lists,
            f"vec_id bigint, embedding {embedding_type}, lists array<int>",
        )
    )


def _replicate_to_tiles(
    df: DataFrame, bucket_counts: DataFrame, hash_col: str, replicate_col: str
) -> DataFrame:
    """Hash each row into one `hash_col` bucket of its list and replicate it to every `replicate_col` bucket."""
    return df.join(broadcast(bucket_counts), "list").withColumns(
        {
            hash_col: pmod(xxhash64("vec_id"), col(hash_col)),
            replicate_col: explode(sequence(lit(0), col(replicate_col) - 1)),
        }
    )


def _scan_ivf_lists(
    probes: DataFrame,
    indexed_candidates: DataFrame,
    index_bc: Broadcast,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each probe's top `k` candidates per cell of its `list` that score at least the `bar` threshold."""

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(
            ceil(count("*") / config.cell_rows).alias(output_col)
        )

    def scan_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return _NEIGHBOURS_SCHEMA.empty_table()
        index = index_bc.value
        dim = len(index_bc.value.rotation)
        queries, candidates = (
            VectorBatch.of(
                table["vec_id"].to_numpy(),
                _to_padded_matrix(table["embedding"], dim),
                index,
                config.block_width,
            )
            for table in (query_table, candidate_table)
        )
        thresholds, candidates = query_table["bar"].to_numpy(), candidates.contenders(k)
        chunks = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(thresholds), _QUERY_BATCH_SIZE)
        ]
        results = [
            scan_top_k(
                queries.part(chunk), candidates, thresholds[chunk], k, config.sigmas
            )
            for chunk in chunks
        ]
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            schema=_NEIGHBOURS_SCHEMA,
        )

    # Safe to collect: there is one row per list, and the sample size bounds the number of lists.
    bucket_counts = count_buckets(probes, "batch").join(
        count_buckets(indexed_candidates, "cell"), "list"
    )
    bucket_counts = create_literal_df(
        probes.sparkSession, bucket_counts.collect(), bucket_counts.schema
    )
    tile_keys = ["list", "cell", "batch"]
    batches = _replicate_to_tiles(probes, bucket_counts, "batch", "cell").groupBy(
        *tile_keys
    )
    cells = _replicate_to_tiles(
        indexed_candidates, bucket_counts, "cell", "batch"
    ).groupBy(*tile_keys)
    return batches.cogroup(cells).applyInArrow(
        scan_tile, "query_id bigint, vec_id bigint, score double"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", row_number().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return each query's approximate top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`, and rows rejected by `filter_valid_vectors` are ignored. A
    candidate with the query's own id is skipped. Shorter vectors are zero-padded. Duplicate candidates are
    kept, while queries are deduplicated by id, keeping the lexicographically smallest vector.

    Returns:
        `query_id`, `rank` (1-based, ties broken by the smaller id), `vec_id`, and `score`, the inner product
        of the original vectors in double precision.
    """
    spark = candidates.sparkSession
    queries = filter_valid_vectors(queries)
    candidates = filter_valid_vectors(candidates)
    all_vectors = candidates.withColumn("stored", lit(True)).union(
        queries.withColumn("stored", lit(False))
    )
    num_candidates, dim = all_vectors.agg(
        count_if("stored"), F.max(size("embedding"))
    ).first()
    if not num_candidates:
        return create_literal_df(
            spark, [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    id_hash = xxhash64("vec_id")
    downsampled = candidates.filter(
        pmod(id_hash, lit(max(1, num_candidates // config.sample_rows))) == 0
    )
    sample = downsampled.orderBy(id_hash).limit(config.sample_rows).toArrow()
    sample = sample if len(sample) else candidates.limit(config.sample_rows).toArrow()
    index = VectorIndex.fit(
        _to_padded_matrix(sample["embedding"], dim), num_candidates, k, config.recall
    )
    index_bc = spark.sparkContext.broadcast(index)

    vector_cols = ["vec_id", "embedding"]
    primary_list = col("lists")[0].alias("list")
    indexed_candidates = _assign_ivf_lists(candidates, index_bc, probing=False).select(
        *vector_cols, primary_list
    )
    assigned_queries = _assign_ivf_lists(
        queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        index_bc,
        probing=True,
    )
    primary_probes = assigned_queries.select(
        *vector_cols, primary_list, lit(-math.inf).alias("bar")
    )
    primary_matches = materialize(
        _rank_top_k(
            _scan_ivf_lists(primary_probes, indexed_candidates, index_bc, k, config), k
        )
    )

    # A query with fewer than k matches in its nearest list has no threshold, and probes every other list.
    thresholds = primary_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    all_lists = sequence(lit(0), lit(len(index.centres) - 1))
    remaining_lists = array_remove(
        when(col("score").isNull(), all_lists).otherwise(col("lists")), col("lists")[0]
    )
    remaining_probes = assigned_queries.join(thresholds, "vec_id", "left").select(
        *vector_cols,
        explode(remaining_lists).alias("list"),
        coalesce("score", lit(-math.inf)).alias("bar"),
    )
    return _rank_top_k(
        primary_matches.drop("rank").union(
            _scan_ivf_lists(remaining_probes, indexed_candidates, index_bc, k, config)
        ),
        k,
    )
