from grainwise.llm.__main__ import main
from grainwise.llm.token_files import read_token_files
from grainwise.session import create_literal_df
from tests.llm.support import read_generated_rows
from tests.support import assert_same_rows, get_generated_tables_dir


def test_jobs_write_their_results(spark, tmp_path):
    for job in ("chat", "write-tokens"):
        main([job, get_generated_tables_dir("sf0.001"), str(tmp_path / job)])
    num_replies = sum(
        turn["role"] == "assistant" for turn in read_generated_rows("conversations")
    )
    assert (
        spark.read.parquet(str(tmp_path / "chat"))
        .filter("loss_chars IS NOT NULL")
        .count()
        == num_replies
    )
    assert read_token_files(spark, str(tmp_path / "write-tokens")).count() == len(
        read_generated_rows("documents")
    )


def test_chat_job_writes_each_example_with_full_context(spark, tmp_path):
    # Build synthetic conversations.
    rows, expected = [], []
    for conv_id, num_turns in ((1, 3), (2, 66), (None, 140)):
        text = ""
        for turn in range(num_turns):
            role = ["system", "user", "assistant"][turn % 3]
            content = f"turn é {turn}"
            rows.append((conv_id, turn, role, content))
            text += f"<s>[ROLE]{role}[/ROLE]\n{content}</s>"
            if role == "assistant":
                expected.append(
                    (conv_id, turn + 1, text, text.rindex(content), len(content))
                )
            elif turn == num_turns - 1:
                expected.append((conv_id, num_turns, text, None, None))
    turns_df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    main(["chat", str(tmp_path), str(tmp_path / "chat")])
    examples_df = spark.read.parquet(str(tmp_path / "chat"))
    assert_same_rows(
        examples_df.select("conv_id", "n_turns", "text", "loss_start", "loss_chars"),
        expected,
    )
