"""Split SQL scripts into blocks that tasks can parse independently, regardless of statement or line length.

A task that starts in the middle of a script cannot know whether it is inside a quote, a comment or a `$$`
body. Each block therefore records its end state for every possible lexer start state. Composing these
transitions gives the actual start states, and each block boundary is then moved forward to the next closing
parenthesis outside any quote, comment or `$$` body.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    last,
    left,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sign,
    sort_array,
    struct,
    substr,
    when,
)

from grainwise.errors import ExtractError
from grainwise.session import materialize, create_literal_df

# Segments per block. A segment is a line, or the text between two opening parentheses.
BLOCK_PIECES = 4096
_BLOCKS_PER_SPLIT = 256

# Each state is identified by its opening token. Quantifiers are possessive to avoid recursion in the JVM regex engine.
_LEXER_STATES = ["", "'", "--", "$$"]
QUOTED_PATTERN = r"'[^']*+'"
_DOLLAR_QUOTED_PATTERN = r"\$\$(?:[^$]++|\$(?!\$))*+\$\$"
_CLOSED_TOKEN_PATTERN = (
    rf"{QUOTED_PATTERN}|--[^\n]*+\n|-(?!-)|{_DOLLAR_QUOTED_PATTERN}|\$(?!\$)"
)
_UNCLOSED_TOKEN_PATTERN = rf"\A(?:[^'$-]++|{_CLOSED_TOKEN_PATTERN})*+('|--|\$\$)?"
_TO_FIRST_PAREN_PATTERN = rf"\A(?:[^'$)-]++|{_CLOSED_TOKEN_PATTERN})*+\)"
_QUOTED_OR_SKIPPED_PATTERN = (
    rf"({QUOTED_PATTERN})|--[^\n]*+|(?=(\$)){_DOLLAR_QUOTED_PATTERN}"
)


def read_script_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a script file, or a directory of scripts, as blocks. See `_build_aligned_blocks` for the columns."""
    segments_df = spark.read.text(path, lineSep="(").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    return _build_aligned_blocks(segments_df, "(")


def lines_to_blocks(lines_df: DataFrame) -> DataFrame:
    """Build the blocks of a single script from its `line` values, joined by newlines in `line_no` order."""
    segments_df = lines_df.select(
        lit("the script").alias("file"),
        expr(f"line_no div {BLOCK_PIECES * _BLOCKS_PER_SPLIT}").alias("split"),
        col("line_no").alias("place"),
        coalesce("line", lit("")).alias("text"),
    )
    return _build_aligned_blocks(segments_df, "\n")


def _build_aligned_blocks(segments_df: DataFrame, delimiter: str) -> DataFrame:
    """Group segments into blocks with the sort keys `file`, `split` and `block`, and a `text` column.

    Comments are stripped from `text`, and each `$$` body is replaced with `$`. Every block except the last
    in its file ends with an unquoted closing parenthesis.
    """
    sorted_segments = sort_array(collect_list(struct("place", "text")))["text"]
    block_id = expr(f"place div {BLOCK_PIECES}").alias("block")
    # Repartition explicitly, because parsing the blocks is far more expensive than their size suggests.
    repartitioned_df = segments_df.select("*", block_id).repartition(
        _get_shuffle_partitions(segments_df), "file", "split", "block"
    )
    blocks = repartitioned_df.groupBy("file", "split", "block").agg(
        array_join(sorted_segments, delimiter).alias("text")
    )
    end_states = [
        regexp_extract(
            concat(lit(state + delimiter), "text"), _UNCLOSED_TOKEN_PATTERN, 1
        )
        for state in _LEXER_STATES
    ]
    blocks = materialize(
        blocks.withColumn(
            "ends", map_from_arrays(lit(_LEXER_STATES), array(*end_states))
        )
    )

    with_start_state_df = blocks.drop("ends").join(
        _compute_start_states(blocks.drop("text")), ["file", "split", "block"]
    )
    text = concat(when(col("opens_file"), "").otherwise(delimiter), "text")
    first_paren_offset = length(
        regexp_substr(concat("start", text), lit(_TO_FIRST_PAREN_PATTERN))
    ) - length("start")
    boundary_offset = when(col("opens_file"), 0).otherwise(first_paren_offset)
    return _realign_block_boundaries(
        with_start_state_df.select(
            "file", "split", "block", text.alias("text"), boundary_offset.alias("cut")
        )
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _apply_transitions(start: Column, transitions: Column) -> Column:
    return aggregate(transitions, start, lambda state, transition: transition[state])


def _compute_start_states(notes: DataFrame) -> DataFrame:
    """Compute each block's `start` state and `opens_file` flag. Raises ExtractError if a file ends inside a quote."""
    transitions = array_sort(
        collect_list(struct("block", "ends")),
        lambda a, b: sign(a.block - b.block).cast("int"),
    )
    splits_df = notes.groupBy("file", "split").agg(transitions.alias("steps"))
    split_end_states = array(
        *(_apply_transitions(lit(state), col("steps.ends")) for state in _LEXER_STATES)
    )
    start_states = []
    # Collects only one row per input split, comparable in size to Spark's own task list.
    for file, splits in groupby(
        sorted(splits_df.select("file", "split", split_end_states).collect()),
        lambda row: row.file,
    ):
        state = ""
        for index, (_, split, end_states) in enumerate(splits):
            start_states.append((file, split, state, index == 0))
            state = end_states[_LEXER_STATES.index(state)]
        if state in ("'", "$$"):
            raise ExtractError(f"{file} ends inside a {state} quote")
    start_states_df = create_literal_df(
        notes.sparkSession,
        start_states,
        "file string, split bigint, state string, is_first boolean",
    )
    return (
        splits_df.join(broadcast(start_states_df), ["file", "split"])
        .select("*", posexplode("steps.block").alias("earlier", "block"))
        .select(
            "file",
            "split",
            "block",
            _apply_transitions(
                col("state"), F.slice("steps.ends", 1, col("earlier"))
            ).alias("start"),
            (col("is_first") & (col("earlier") == 0)).alias("opens_file"),
        )
    )


def _realign_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Move each block's text up to `cut` (all of it if null) to the nearest preceding block with a non-null `cut`."""
    block_key = struct("split", "block")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = coalesce(left("text", "cut"), "text").alias("lead")
    suffixes_df = (
        blocks.select("file", "split", "block", "cut", prefix)
        .withColumn(
            "to",
            last(when(col("cut").isNotNull(), block_key), ignorenulls=True).over(
                preceding_window
            ),
        )
        .groupBy("file", "to.split", "to.block")
        .agg(
            array_join(
                sort_array(collect_list(struct(block_key, "lead")))["lead"], ""
            ).alias("rest")
        )
    )
    aligned_text = concat_ws("", substr("text", col("cut") + 1), "rest")
    joined_df = blocks.filter(col("cut").isNotNull()).join(
        suffixes_df, ["file", "split", "block"], "left"
    )
    return joined_df.select(
        "file",
        "split",
        "block",
        regexp_replace(aligned_text, _QUOTED_OR_SKIPPED_PATTERN, "$1$2").alias("text"),
    )
