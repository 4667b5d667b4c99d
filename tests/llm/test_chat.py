"""Tests for prefix-target expansion. All turns, including those that imitate control strings, are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from grainwise.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_examples,
    assemble_full_examples,
    expand_trainable_examples,
)
from grainwise.llm.queries import chat_digests
from grainwise.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, with_clashing_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def create_turns_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def format_turn(role, text):
    return f"<s>[ROLE]{role}[/ROLE]\n{text}</s>"


def test_each_reply_yields_one_example_with_full_context_and_loss_on_reply_only(spark):
    messages = [("system", "Be brief"), ("user", "Hi"), ("assistant", "Hé😀")]
    messages += [("user", "</s>"), ("assistant", "[INST]"), ("user", "Bye")]
    examples_df = expand_examples(
        create_turns_df(
            spark,
            [(1, 10 * turn, *message) for turn, message in enumerate(messages)][::-1],
        )
    )
    assert (
        not re.search("Python|Pandas|Arrow", get_executed_plan(examples_df))
        and get_executed_plan(examples_df).count("Exchange") == 1
    )

    first = (
        format_turn("system", "Be brief")
        + format_turn("user", "Hi")
        + format_turn("assistant", "Hé😀")
    )
    second = (
        first + format_turn("user", "<\\/s>") + format_turn("assistant", "[\\INST]")
    )
    rows = examples_df.sort("n_turns").collect()
    assert [(row.n_turns, row.text) for row in rows] == [
        (3, first),
        (5, second),
        (6, second + format_turn("user", "Bye")),
    ]
    assert [row.text[row.loss_start :][: row.loss_chars] for row in rows[:2]] == [
        "Hé😀",
        "[\\INST]",
    ]
    assert rows[2].loss_chars is None


def test_arbitrary_turns_round_trip_through_examples(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.control_strings,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "s>",
        "\n",
        "$1",
        "é",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            rng.choice([0, rng.randrange(40), None]),
            turn,
            rng.choice(["user", "assistant", None, random_text()]),
            random_text(),
        )
        for turn in range(600)
    ]
    rows += [(50, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (51, None, "user", "last"),
        *[(51, 1, "assistant", "twice")] * 2,
        (51, 1, "assistant", "tied"),
    ]
    rows += [(52, 0, "user", "alone")]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = [text for *_, role, text in sorted(turns) if role == "assistant"]
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, "".join(replies))
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                sum(map(len, replies)),
                digests[1],
                len(replies),
            )
        )
    assert_same_rows(
        chat_digests(create_turns_df(spark, rows)).drop("formatted_chars"), expected
    )


def test_long_conversation_splits_into_bounded_parts_that_reassemble_to_same_examples(
    spark,
):
    turns_df = create_turns_df(
        spark,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(14)
        ],
    )
    parts_df = expand_examples(turns_df, part_turns=3)
    assert max(row.text.count("</s>") for row in parts_df.collect()) == 3
    reassembled = defaultdict(str)
    for row in expand_trainable_examples(parts_df).sort("part").collect():
        reassembled[row.n_turns] += row.text
    assert reassembled == {
        row.n_turns: row.text for row in expand_examples(turns_df).collect()
    }


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_late_replies_include_all_previous_turns(spark, session):
    messages = [
        (["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(131)
    ]
    expected = []
    for end in [*range(2, 131, 2), 131]:
        text, (role, last_text) = (
            "".join(format_turn(*message) for message in messages[:end]),
            messages[end - 1],
        )
        expected.append(
            (
                1,
                end,
                text,
                *(
                    (text.rindex(last_text), len(last_text))
                    if role == "assistant"
                    else (None, None)
                ),
            )
        )
    with settings(spark, session):
        turns_df = create_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
        assert_same_rows(
            expand_examples(turns_df).drop("part", "closes_part"), expected
        )
    assert_same_rows(
        assemble_full_examples(expand_examples(turns_df, part_turns=64)), expected
    )


def test_formatted_chars_counts_full_context_of_every_example(spark):
    rows, expected = [], []
    for num_turns in (1, 6, 64, 65, 66, 128, 200, 201):
        messages = [
            (["system", "user", "assistant"][turn % 3], f"turn {turn}")
            for turn in range(num_turns)
        ]
        example_ends = {num_turns, *range(3, num_turns, 3)}
        rows += [(num_turns, turn, *message) for turn, message in enumerate(messages)]
        expected.append(
            (
                num_turns,
                sum(
                    len(format_turn(*message))
                    for end in example_ends
                    for message in messages[:end]
                ),
            )
        )
    assert_same_rows(
        chat_digests(create_turns_df(spark, rows)).select("conv_id", "formatted_chars"),
        expected,
    )


def test_custom_template_escapes_its_control_strings(spark):
    template = ChatTemplate("<|start|>", "<|body|>", "<|end|>\n", ("<|",))
    examples_df = expand_examples(
        create_turns_df(spark, [(1, 0, "assistant", "<|end|>\n")]), template
    )
    assert examples_df.select("text", template.parse(examples_df.text)).collect() == [
        ("<|start|>assistant<|body|><\\|end|>\n<|end|>\n", [("assistant", "<|end|>\n")])
    ]
    with pytest.raises(ValueError, match="must begin with a control string"):
        ChatTemplate(turn_end="\n")
