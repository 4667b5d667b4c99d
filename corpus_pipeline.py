"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

TABLES contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage consumes the output of
the previous one, and every stage except the last preserves the columns of `documents`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from grainwise.llm.decontamination import drop_contaminated
from grainwise.llm.line_dedup import drop_repeated_lines
from grainwise.llm.near_duplicates import drop_near_duplicates
from grainwise.llm.quality import quality_score
from grainwise.llm.queries import (
    MIN_QUALITY,
    packing_plan,
    read_table,
    trained_quality_model,
)
from grainwise.session import build_session, discard_materialized, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; without labels, all rows are kept."""
    return docs.filter(
        quality_score(docs, trained_quality_model(spark, sf_dir)) >= MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all their words are dropped. Those with no words to begin with, or null text, are kept as is.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest `doc_id`. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read.

    Intermediate files are written to shared scratch storage and deleted as soon as the next stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        discard_materialized(docs)
        docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
