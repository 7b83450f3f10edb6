"""Tests for the command-line interface."""

from datetime import date

import pytest

from offerloom import __main__ as command_line
from offerloom.registry import all_jobs


def test_lists_all_jobs_with_summaries(capsys):
    command_line.main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_parse_value_handles_json_dates_and_strings():
    assert command_line.parse_value('["2025-07-01", ["2025-07-02"]]') == [
        date(2025, 7, 1),
        [date(2025, 7, 2)],
    ]
    assert [
        command_line.parse_value(text) for text in ("5", "/lake", "2025-07-01")
    ] == [5, "/lake", date(2025, 7, 1)]


def test_runs_job_with_parameters(spark, odd_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["salary_histogram", odd_folder, "bins=2", "--save", f"{tmp_path}/result"]
    )
    assert {row.bin for row in spark.read.parquet(f"{tmp_path}/result").collect()} == {
        0,
        1,
    }
    with pytest.raises(SystemExit):
        command_line.main(["salary_histogram", odd_folder, "colour=red"])
