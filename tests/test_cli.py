"""Tests for the CLI, run in-process on the shared test SparkSession."""

import pytest

from tallyline.cli import main


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args) -> int:
        return main([*map(str, args), "--output", str(tmp_path / "out")])

    return run_command


def test_log_report_prints_and_writes_reports(run, tmp_path, capsys):
    # Synthetic log line.
    line = (
        '192.0.2.1 - - [12/Mar/2024:05:03:07 +0000] "GET /a HTTP/1.1" 200 512 "-" "-"'
    )
    (tmp_path / "access.log").write_text(line)
    assert run("log-report", tmp_path / "access.log", "--zone", "Asia/Tokyo") == 0
    assert "|14  |1       |" in capsys.readouterr().out
    assert len(list((tmp_path / "out").glob("log_analysis_*/*.csv"))) == 5


def test_track_report_exports_selected_reports(run, tmp_path):
    (tmp_path / "tracks.csv").write_text("track_name,streams\nA,1\n")
    assert (
        run("track-report", tmp_path / "tracks.csv", "--export", "average_streams") == 0
    )
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == {
        "average_streams",
        "refused",
    }


def test_printed_reports_are_not_truncated(run, tmp_path, capsys):
    years = range(1901, 1961)
    (tmp_path / "tracks.csv").write_text(
        "released_year\n" + "".join(f"{year}\n" for year in years)
    )
    assert run("track-report", tmp_path / "tracks.csv") == 0
    stdout = capsys.readouterr().out
    assert all(f"|{year} " in stdout for year in years) and "only showing" not in stdout


@pytest.mark.parametrize("command", ["log-report", "track-report", "validate-tracks"])
def test_failure_is_logged_and_returns_exit_code_one(run, tmp_path, caplog, command):
    assert run(command, tmp_path / "missing") == 1
    assert "failed" in caplog.text and "PATH_NOT_FOUND" in caplog.text


@pytest.mark.parametrize(
    "command",
    "log-ingest daily-totals page-loads unique-clients catalog-upsert repair-features export-scores".split(),
)
def test_table_jobs_write_output(run, odd_dir, tmp_path, command):
    assert run(command, "--data", odd_dir) == 0
    assert any((tmp_path / "out").rglob("part-*"))


def test_replay_of_empty_store_prints_empty_summary(run, capsys):
    assert run("replay-quarantine") == 0
    assert "|reason|recovered|count|" in capsys.readouterr().out


def test_anonymize_does_not_log_secret(run, odd_dir, tmp_path, caplog):
    # Dummy secret for testing.
    (tmp_path / "secret").write_text("not-a-real-secret\n")
    assert (
        run("anonymize", "--data", odd_dir, "--secret-file", tmp_path / "secret") == 0
    )
    assert "not-a-real-secret" not in caplog.text


def test_query_writes_to_named_subdirectory_and_preserves_existing_files(
    spark, run, odd_dir, tmp_path
):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("not ours")
    assert run("query", "top_ips", "--data", odd_dir) == 0
    assert spark.read.parquet(str(tmp_path / "out" / "top_ips")).count() == 10
    assert (tmp_path / "out" / "notes.txt").exists()


def test_stream_processes_available_data_and_terminates(run, odd_dir, tmp_path):
    assert run("stream", "log-report", "--input", f"{odd_dir}/access_log.parquet") == 0
    assert len(list((tmp_path / "out").glob("log_analysis_*/*.csv"))) == 5
