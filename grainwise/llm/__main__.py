"""Run a corpus operator on a directory of Parquet tables: `python -m grainwise.llm JOB TABLES OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from grainwise.llm import queries
from grainwise.session import build_session

JOBS = {
    "extract": queries.page_texts,
    "quality": queries.document_quality,
    "dedup-lines": queries.documents_without_repeated_lines,
    "near-duplicates": queries.near_duplicate_documents,
    "decontaminate": queries.contaminated_documents,
    "count-tokens": queries.token_counts,
    "pack": queries.packed_documents,
    "neighbours": queries.embedding_neighbours,
    "chat": queries.chat_examples,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="grainwise.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=[*JOBS, "write-tokens"])
    parser.add_argument(
        "tables",
        help="the folder of documents, labels, benchmark, pages, embeddings or conversations",
    )
    parser.add_argument(
        "output",
        help="a new folder for the result: token files for write-tokens, else Parquet",
    )
    args = parser.parse_args(argv)
    if args.job == "write-tokens":
        queries.stored_token_ids(build_session(), args.tables, args.output)
    else:
        JOBS[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
