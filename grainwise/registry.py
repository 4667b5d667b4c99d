"""All jobs by name. A job takes a session and a root folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from grainwise import clinic, ledger, plans, quality, retail, streaming

Job = Callable[..., DataFrame]

PACKAGES = (retail, ledger, clinic, quality, plans, streaming)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """What a job returns with its default arguments, stated in plain SQL for DuckDB, if that is possible.

    The statements lie in `sql/` beside the job's module, and the tests compare each job with its own.
    A line `-- include a, b` stands for common table expressions that the load plans share.
    """
    path = _get_sql_path(job, job.__name__)
    if not path.exists():
        return None

    def included(line: re.Match) -> str:
        return ",\n".join(
            _get_sql_path(plans, name).read_text("utf-8")
            for name in line[1].split(", ")
        )

    return re.sub(
        r"^-- include (.+)$", included, path.read_text("utf-8"), flags=re.MULTILINE
    )


def _get_sql_path(beside: object, name: str) -> Path:
    return Path(inspect.getfile(beside)).parent / "sql" / f"{name}.sql"
