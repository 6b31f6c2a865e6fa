from __future__ import annotations

import pytest

from gridloom import cli
from tests.support.compare import collect_sorted_rows
from tests.support.samples import (
    BAD_TIME,
    BASE_PLAN,
    FANS,
    PUMPS,
    plan_file,
    series_file,
    write_files,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_ingest_to_query_end_to_end(spark, tmp_path, capsys):
    files = {
        series_file("1y_base"): PUMPS,
        plan_file("1y_base"): BASE_PLAN,
        series_file("1y_bad"): BAD_TIME,
    }
    input_dir = write_files(tmp_path / "data", files)
    warehouse_args = ["--warehouse", str(tmp_path / "w")]
    snapshot_dir = str(tmp_path / "t")
    output_dir = str(tmp_path / "r")

    cli.main(
        [
            "ingest",
            input_dir,
            *warehouse_args,
            "--export-dir",
            str(tmp_path / "exports"),
        ]
    )
    assert "bad_time" in capsys.readouterr().out
    assert sorted(path.name for path in (tmp_path / "exports").iterdir()) == [
        "plan",
        "timeseries",
    ]

    cli.main(
        [
            "ingest",
            input_dir,
            *warehouse_args,
            "--replace",
            series_file("1y_base"),
            "--keep-constants",
        ]
    )
    write_files(tmp_path / "data", {series_file("1y_high"): FANS})
    cli.main(["watch", input_dir, *warehouse_args])
    cli.main(["compact", *warehouse_args])
    cli.main(["snapshot", *warehouse_args, snapshot_dir])
    cli.main(["run", "scenario_load_status", snapshot_dir, "--output", output_dir])
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "scenario", "timeseries_rows", "plan_rows"
    ) == [
        ("base", 30, 5),
        ("high", 6, 0),
    ]


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "The ten cheapest solved scenarios" in capsys.readouterr().out
