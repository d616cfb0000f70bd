"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from stageloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_runs_with_conventions_file(awkward, tmp_path):
    conventions_path = tmp_path / "conventions.toml"
    result_dir = tmp_path / "result"
    conventions_path.write_text('table_rules = [["^HEN$", "CHICKEN"]]')
    args = [
        "table_name_rules",
        awkward.data_dir,
        "--conventions",
        conventions_path,
        "--result-dir",
        result_dir,
    ]
    assert cli.main(list(map(str, args))) == 0
    assert [
        row["new_table_name"]
        for row in pq.read_table(result_dir).to_pylist()
        if row["renamed"]
    ] == ["CHICKEN"]


def test_unknown_convention_exits_with_error(awkward, tmp_path, caplog):
    conventions_path = tmp_path / "conventions.toml"
    conventions_path.write_text("tabel_rules = []")
    assert (
        cli.main(
            ["table_map", str(awkward.data_dir), "--conventions", str(conventions_path)]
        )
        == 1
    )
    assert "unknown settings: tabel_rules" in caplog.text


def test_missing_input_exits_with_error(tmp_path, caplog):
    assert cli.main(["stage_users", str(tmp_path)]) == 1
    assert "raw_users is missing" in caplog.text


def test_job_help_lists_only_supported_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_upsert_jobs", "--help"])
    usage = capsys.readouterr().out
    assert "--interval" in usage
    assert "--conventions" not in usage
