"""Tests for the command-line interface."""

import pytest

from plugmart.cli import JOBS, main
from plugmart.storage.warehouse import ROOT_SETTING
from tests.support import assert_rows, make_change, changes, settings


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 4 for line in lines)


def test_run_accepts_job_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "top_models_per_county",
            "--data",
            awkward_dir,
            "--set",
            "places=2",
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output).select("place").distinct(), [(1,), (2,)])
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        main(["run", "top_models_per_county", "--data", awkward_dir, "--set", "size=2"])


def test_preview_prints_warehouse_table(spark, awkward_dir, warehouse, capsys):
    with settings(spark, {ROOT_SETTING: ""}):
        main(
            [
                "run",
                "dim_make_model_load",
                "--data",
                awkward_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
    main(["preview", "gold.dim_make_model", "--warehouse", warehouse.root])
    assert "model_key" in capsys.readouterr().out


def test_stream_resumes_from_checkpoint(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    first, second = (
        make_change(change_id, "2024-08-01", "2024-07-20", "insert", "1")
        for change_id in (1, 2)
    )
    for batch in ([first], [first, second]):
        changes(spark, *batch).write.parquet(inbox, mode="append")
        main(
            [
                "stream",
                "silver-changes",
                "--inbox",
                inbox,
                "--warehouse",
                warehouse.root,
            ]
        )
    assert_rows(
        spark.table("silver.registration_changes").select("change_id", "part"),
        [(1, "batch-0"), (2, "batch-1")],
    )
