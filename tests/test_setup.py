"""Test dataset declarations, scratch storage and the CLI."""

import json
import os
import re
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from grainwise import (
    Control,
    Dataset,
    DeclarationError,
    Field,
    Measure,
    Table,
    View,
    files,
    session,
)
from grainwise.cli import main
from grainwise.datasets import DATASETS
from grainwise.plans.load import get_current_release
from grainwise.session import (
    CHECKPOINT_DIR,
    discard_materialized,
    run_in_parallel,
    materialize,
    new_scratch_path,
)

KEY_FIELD = Field("id", "bigint")
MINIMAL_TABLE = Table("plain", "One row.", (KEY_FIELD,))


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_declarations_round_trip_through_json(dataset):
    assert Dataset.from_dict(json.loads(json.dumps(asdict(dataset)))) == dataset


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field("price", "double"),
        lambda: Field("day", "string", holds="week"),
        lambda: Table("t", "", (Field("name", "string"),)),
        lambda: Table("t", "", (KEY_FIELD, KEY_FIELD)),
        lambda: Dataset("no spaces", (MINIMAL_TABLE,)),
        lambda: Dataset(
            "d",
            (
                Table("child", "", (KEY_FIELD, Field("up", "bigint", parent="plain"))),
                MINIMAL_TABLE,
            ),
        ),
        lambda: Dataset(
            "d", (MINIMAL_TABLE,), views=(View("v", "", "SELECT * FROM {missing}"),)
        ),
        lambda: Dataset(
            "d",
            (MINIMAL_TABLE,),
            controls=(Control("c", Measure.JOINED, "plain", "id"),),
        ),
        lambda: Dataset.from_dict({"name": "d", "tables": [{"name": "t"}]}),
    ],
)
def test_invalid_declarations_are_rejected(declare):
    with pytest.raises(DeclarationError):
        declare()


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_only_materialized_results_can_be_discarded(spark):
    materialized_df = materialize(spark.range(5))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    discard_materialized(spark.read.parquet(str(folder)))
    assert materialized_df.count() == 5
    discard_materialized(materialized_df)
    assert not folder.exists()


def test_path_signature_tracks_nested_file_mtime_and_ignores_atime(spark, tmp_path):
    file = tmp_path / "day=1; 100%" / "part"
    file.parent.mkdir()
    file.write_text("a")
    signatures = []
    for atime, mtime in ((1, 1), (2, 1), (2, 2)):
        os.utime(file, (atime, mtime))
        signatures.append(files.compute_path_signature(spark, str(tmp_path)))
    assert signatures[0] == signatures[1] != signatures[2]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(cluster_session)


def test_parallel_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert run_in_parallel(
            spark, sc.getLocalProperty, [job_group_key, job_group_key]
        ) == ["nightly", "nightly"]
    finally:
        sc.setLocalProperty(job_group_key, None)


def test_cli_load_and_query_end_to_end(spark, sample, warehouse, tmp_path, capsys):
    assert (
        main(
            [
                "load",
                sample,
                warehouse,
                "--only",
                "ledger",
                "--strict",
                "--expect",
                "net=3651.10",
            ]
        )
        == 0
    )
    assert "ledger loaded as release 1: ledger_accounts 3," in capsys.readouterr().out
    assert main(["sql", warehouse, "ledger", "SELECT value FROM signed_amounts"]) == 0
    assert "5548.90" in capsys.readouterr().out
    batch_path = tmp_path / "merchants.csv"
    batch_path.write_text(
        "merchant_id,merchant_name,category\n4,Again,food\n,New,food\n"
    )
    assert main(["append", warehouse, "ledger", "merchants", str(batch_path)]) == 0
    assert sorted(re.findall("duplicate_key|inserted", capsys.readouterr().out)) == [
        "duplicate_key",
        "inserted",
    ]
    assert (
        main(
            [
                "sql",
                warehouse,
                "ledger",
                "SELECT merchant_name FROM merchants WHERE merchant_id = 5",
            ]
        )
        == 0
    )
    assert "New" in capsys.readouterr().out
    assert main(["unused", f"{warehouse}/ledger"]) == 0
    unused_paths = tuple(capsys.readouterr().out.splitlines())
    release = get_current_release(spark, warehouse, "ledger")
    referenced_paths = [
        release.store.location(part)
        for table in release.tables.values()
        for part in table.parts
    ]
    assert unused_paths and not any(
        folder.startswith(unused_paths) for folder in referenced_paths
    )
    assert main(["describe", warehouse, "ledger"]) == 0
    assert "One bank account" in capsys.readouterr().out
    assert (
        main(
            ["run", "account_balances", warehouse, "--out", str(tmp_path / "balances")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "balances")).count() == 3


def test_release_shuffles_trims_native_heap(spark, monkeypatch):
    reports = []
    original_trim = session._trim_native_heap
    monkeypatch.setattr(
        session, "_trim_native_heap", lambda spark: reports.append(original_trim(spark))
    )
    session.release_shuffles(spark)
    [report] = reports
    assert report.startswith(("Trim native heap", "Not available"))


def test_cli_proposes_normal_form(spark, sample, capsys):
    assert main(["propose", f"{sample}/retail_order_items.parquet"]) == 0
    assert re.search(r"key\| +order_item_id\|", capsys.readouterr().out)


def test_cli_exits_nonzero_on_failed_quality_check(spark, sample, capsys):
    assert main(["run", "check_ledger_totals", sample, "net=1.10", "enforce=true"]) == 1
    assert "net is 3651.10, expected 1.10" in capsys.readouterr().err


def test_cli_lists_jobs_with_options(capsys):
    assert main(["jobs"]) == 0
    assert "revenue_ranking_page [offset=] [limit=]" in capsys.readouterr().out
