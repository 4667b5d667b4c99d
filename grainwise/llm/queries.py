"""Queries that run the corpus operators with production parameters on the Parquet tables under a root directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from grainwise.llm.chat import DEFAULT_TEMPLATE, expand_examples, trainable_text
from grainwise.llm.decontamination import find_contamination
from grainwise.llm.near_duplicates import find_near_duplicate_groups
from grainwise.llm.neighbours import find_nearest_neighbours
from grainwise.llm.packing import tokenize_and_chunk, pack_best_fit
from grainwise.llm.quality import QualityModel, fit_quality_model, quality_score
from grainwise.llm.site_templates import extract_main_text
from grainwise.llm.token_counts import count_tokens
from grainwise.llm.token_files import read_token_files, write_token_files
from grainwise.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"

MIN_QUALITY = 0.5


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    return extract_main_text(read_table(spark, root, "pages"))


def token_counts(
    spark: SparkSession,
    root: str,
    tokenizer: str = SENTENCEPIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `limit` tokens."""
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def chat_examples(spark: SparkSession, root: str) -> DataFrame:
    """Expand conversations into one training example per reply, with all preceding turns and a loss mask."""
    return expand_examples(read_table(spark, root, "conversations")).drop(
        "part", "closes_part"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, parse them back, and compute round-trip digests per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` covers all
    trainable text. `sha2` cannot be computed incrementally, so this audit holds a conversation's text in one
    row, as its last example does. `formatted_chars` is the total length of the conversation's examples.
    """

    def concat_in_turn_order(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("n_turns", col_name)))[col_name], ""
        )

    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_examples = (
        expand_examples(turns)
        .withColumn(
            "turns", when(col("closes_part"), DEFAULT_TEMPLATE.parse(col("text")))
        )
        .withColumns(
            {"listing": array_join(serialized_turns, ""), "loss": trainable_text()}
        )
        .withColumns({"turns": array_size("turns"), "chars": length("text")})
    )
    return parsed_examples.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"),
        sha2(concat_in_turn_order("listing"), 256).alias("turns_sha256"),
        coalesce(F.sum(length("loss")), lit(0)).alias("loss_chars"),
        sha2(concat_in_turn_order("loss"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("loss").alias("n_examples"),
    )


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def stored_token_ids(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    eos_id: int = 0,
) -> DataFrame:
    """Write all documents as bit-packed token ids to `output_dir` (default: scratch), and read back checksums."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, root, "documents"), output_dir, tokenizer, eos_id
    )
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def embedding_neighbours(
    spark: SparkSession, root: str, every: int = 20, count: int = 20
) -> DataFrame:
    """Find the `count` nearest neighbours by inner product of each embedding whose id is divisible by `every`."""
    embeddings = read_table(spark, root, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings, count
    )


def packing_plan(
    docs: DataFrame,
    tokenizer: str = BYTE_TOKENIZER,
    eos_id: int = 2,
    capacity: int = 1024,
) -> DataFrame:
    """Return the sequence and offset of each chunk of `docs`, with a checksum in place of its token ids."""
    return pack_best_fit(
        _replace_ids_with_checksum(
            tokenize_and_chunk(docs, tokenizer, eos_id, capacity)
        ),
        capacity,
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing_plan(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return find_near_duplicate_groups(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def is_held_out() -> Column:
    """Return a predicate for the third of rows whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def trained_quality_model(spark: SparkSession, root: str) -> QualityModel:
    """Fit the quality model on the training split, with the declared document size as its only metadata feature."""
    labels = read_table(spark, root, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_table(spark, root, "documents"), labels, metadata=["n_chars"]
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether its label was held out."""
    docs = read_table(spark, root, "documents")
    score = quality_score(docs, trained_quality_model(spark, root))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
