"""Score document quality with a factorisation machine.

Its pairwise terms capture interactions between words and document structure. For example, a pipe character
is normal in a table but noise between the words of a sentence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log1p,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from grainwise.llm.factorisation import FactorisationMachine, SparseRows
from grainwise.llm.quality_features import NUM_FEATURES, extract_features
from grainwise.llm.tasks import (
    BatchColumns,
    sizes_to_bounds,
    map_texts,
    ship_library,
    slice_batches,
    select_texts,
)

# Scoring needs about three times the working memory that `slice_batches` assumes for the same text.
_SLICE_SIZE_DIVISOR = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it reads in addition to `text`."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return one hash per column. Numbers are bucketed by order of magnitude, and null is its own category."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return rint(log1p(F.abs(docs[name].cast("double"))))
        return docs[name].cast("string")

    return array(*(xxhash64(lit(name), to_category(name)) for name in columns)).cast(
        "array<bigint>"
    )


def _extract_batch_features(batch: pa.RecordBatch) -> SparseRows:
    return extract_features(
        batch["text"], batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    )


def _fit_factorisation_machine(
    examples: DataFrame, rank: int, penalty: float
) -> FactorisationMachine:
    table = examples.toArrow().sort_by("doc_id")
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    bounds = sizes_to_bounds(features.value_lengths().to_numpy())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), bounds
    )
    return FactorisationMachine.fit(
        rows, table["label"].to_numpy(), NUM_FEATURES, rank, penalty
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit a classifier for `labels.quality` (0 or 1, by `doc_id`) on the full text and `metadata` columns of `docs`.

    Labels that are null or have no `doc_id` are ignored. Both inputs are deduplicated by id, keeping the lowest
    label and a single document. If no document is labelled, the model scores everything 0.5.

    Args:
        max_rows: maximum number of labelled documents to train on, sampled by a hash of their id. Only
            their features are collected to the driver: six bytes each, at most `NUM_FEATURES` per document.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = select_texts(docs, _hash_metadata(docs, metadata).alias("metadata")).join(
        sampled_labels, "doc_id"
    )

    def featurize(batch: pa.RecordBatch) -> BatchColumns:
        features, values, bounds = _extract_batch_features(batch)
        list_arrays = (
            pa.ListArray.from_arrays(bounds.astype(np.int32), entries)
            for entries in (features, values)
        )
        return batch["doc_id"], batch["label"], *list_arrays

    examples = map_texts(
        sample,
        featurize,
        "doc_id bigint, label int, features array<smallint>, values array<float>",
    )
    deduplicated_examples = examples.groupBy("doc_id").agg(
        F.min(struct("label", "features", "values")).alias("row")
    )
    machine = _fit_factorisation_machine(
        deduplicated_examples.select("doc_id", "row.*"), rank, penalty
    )
    # Otherwise the Arrow pool would retain the training examples' memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return QualityModel(machine, tuple(metadata))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return a column with the probability that each row of `docs` has label 1. Requires no shuffle.

    A score depends only on the full `text` and the model's metadata columns. Null text is treated as
    empty, and empty text is scored normally.
    """
    ship_library(docs.sparkSession)
    machine = model.machine

    @arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts, "metadata": metadata})],
            finer=_SLICE_SIZE_DIVISOR,
        )
        # As in `map_batches`, the Python worker outlives its task and must not retain freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        scores = np.concatenate(
            [
                [],
                *(
                    machine.probabilities(_extract_batch_features(batch))
                    for batch in batches
                ),
            ]
        )
        pa.default_memory_pool().release_unused()
        return pa.array(scores)

    return score(coalesce(docs["text"], lit("")), _hash_metadata(docs, model.metadata))
