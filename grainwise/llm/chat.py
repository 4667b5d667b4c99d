"""Turn conversations into training examples by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own. All turns before it are its context, and only that
reply is trainable.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from grainwise.operators.joins import equi_join, lookup
from grainwise.operators.numbering import with_running_totals
from grainwise.session import materialize

ASSISTANT_ROLE = "assistant"

# The examples that end within this many turns are built together, so a very long conversation takes many tasks.
_TURNS_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, role, `role_end`, text, `turn_end`.

    Inside roles and texts, backslashes are doubled and each control string gets a backslash after its
    first character. Content can therefore never pass for a marker, and `unescape` restores it exactly.
    """

    turn_start: str = "<s>[ROLE]"
    role_end: str = "[/ROLE]\n"
    turn_end: str = "</s>"
    control_strings: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "[/INST]",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if not marker.startswith(self.control_strings):
                raise ValueError(
                    f"the marker {marker!r} must begin with a control string"
                )

    def escape(self, text: Column) -> Column:
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn in formatted text."""

        def turn(written: Column) -> Column:
            content = substr(written, lit(len(self.turn_start) + 1))
            role, text = (
                self.unescape(split_part(content, lit(self.role_end), lit(part)))
                for part in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int | None = None,
) -> DataFrame:
    """One example for each assistant turn of rows with `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn` (nulls last), then by role and text. Null text and a null role count as
    empty, a repeated row is another turn, and rows with a null `conv_id` form one conversation.

    An example's `text` is every turn of the conversation up to its reply, so the total size is quadratic in a
    conversation's length. A conversation that does not end in a reply gets a closing row in which nothing is
    trainable, so the output holds every turn.

    `part_turns` asks for a compact form instead, in parts of so many turns that each have a closing row. A
    `text` then starts with its own part, and `whole_examples` puts the earlier parts before it.

    Returns:
        `conv_id`, `n_turns` (up to and including the example's last), `part`, `closes_part`, `text`, and
        the loss mask as `loss_start` (from 0) and `loss_chars` in code points, both null without a reply.
    """
    rows = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    # Whole examples need every turn in all later batches, which a turn knows if it is numbered from the end.
    step, direction = (1, asc) if part_turns else (-1, desc)
    order = [direction(name) for name in ("unnumbered", "turn", "role", "text")]
    rows = with_running_totals(rows, {"number": lit(step)}, ["conv_id"], order)
    rows = rows.withColumn("content", template.escape(col("text")))
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    written = concat(header, "content", lit(template.turn_end))
    loss_chars = when(col("role") == ASSISTANT_ROLE, length("content").cast("bigint"))
    own_batch = expr(f"(abs(number) - 1) div {part_turns or _TURNS_PER_BATCH}")
    turn = struct(
        "number",
        own_batch.alias("batch"),
        written.alias("written"),
        loss_chars.alias("loss_chars"),
    )
    batches = (
        rows.select("conv_id", turn.alias("turn"))
        .withColumn(
            "batch",
            (
                col("turn.batch")
                if part_turns
                else explode(sequence(lit(0), "turn.batch"))
            ),
        )
        .groupBy("conv_id", "batch")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )

    held = (col("place") + 1).cast("bigint")
    if part_turns:
        place = {
            "n_turns": col("last.number"),
            "part": col("batch"),
            "closes_part": held == size("turns"),
        }
    else:
        place = {
            "n_turns": held,
            "part": lit(0).cast("bigint"),
            "closes_part": col("last.number") == -1,
        }
    examples = (
        batches.select("*", posexplode("turns").alias("place", "last"))
        .withColumns(place)
        .filter("last.batch = batch AND (last.loss_chars IS NOT NULL OR closes_part)")
        .withColumn(
            "text", array_join(F.slice("turns.written", 1, col("place") + 1), "")
        )
    )
    loss_start = length("text") - len(template.turn_end) - col("last.loss_chars")
    return examples.select(
        "conv_id", *place, "text", loss_start.alias("loss_start"), "last.loss_chars"
    )


def _expand_context_parts(rows: DataFrame, examples: DataFrame) -> DataFrame:
    rows = rows.drop("closes_part")
    earlier = explode(sequence(lit(0), col("part") - 1)).alias("part")
    needed = rows.filter(col("part") > 0).select("conv_id", "n_turns", earlier)
    closing = examples.filter("closes_part").select("conv_id", "part", "text")
    return rows.unionByName(
        lookup(needed, closing, ["conv_id", "part"], nulls_match=True),
        allowMissingColumns=True,
    )


def expand_trainable_examples(examples: DataFrame) -> DataFrame:
    """Every trainable example as all its rows: joined in the order of `part`, their texts are the whole example.

    `conv_id` and `n_turns` name the example, and only its last row has a loss mask.
    """
    return _expand_context_parts(
        examples.filter(col("loss_chars").isNotNull()), examples
    )


def assemble_full_examples(examples: DataFrame) -> DataFrame:
    """Every example of the compact form as one row with all its context.

    A conversation that does not end in a reply keeps a last row without a loss mask, so no turn is lost.

    Returns:
        `conv_id`, `n_turns`, `text`, and the loss mask within that text as `loss_start` and `loss_chars`.
    """
    examples = materialize(examples)
    name = ["conv_id", "n_turns"]
    ends = examples.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    unanswered = equi_join(
        examples.filter(col("loss_chars").isNull()),
        ends,
        name,
        "left_semi",
        nulls_match=True,
    )
    parts = expand_trainable_examples(examples).unionByName(
        _expand_context_parts(unanswered, examples)
    )
    before_loss = F.sum(coalesce("loss_start", length("text")))
    return parts.groupBy(*name).agg(
        array_join(sort_array(collect_list(struct("part", "text")))["text"], "").alias(
            "text"
        ),
        when(count("loss_chars") > 0, before_loss).alias("loss_start"),
        F.max("loss_chars").alias("loss_chars"),
    )


def trainable_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The text under an example's loss mask, unescaped; null for a row without one."""
    return template.unescape(substr("text", col("loss_start") + 1, "loss_chars"))
