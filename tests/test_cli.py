"""The command line runs the jobs and signals requested days without input."""

from __future__ import annotations

from pathlib import Path

from marketlens.cli import main
from tests.support import scale_dir


def test_backfill_command_reports_empty_days(spark, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    status = main(["backfill", "--landed", scale_dir("sf0.001"), "--lake", lake,
                   "--days", "2024-03-10", "2024-05-01"])
    out = capsys.readouterr().out
    assert status == 2
    assert "rebuilt 2024-03-10" in out and "no input for 2024-05-01" in out
    assert (Path(lake) / "silver" / "products" / "date=2024-03-10").is_dir()


def test_daily_command(spark, tmp_path):
    lake = str(tmp_path / "lake")
    assert main(["daily", "--landed", scale_dir("sf0.001"), "--lake", lake, "--day", "2024-03-30"]) == 0
    assert (Path(lake) / "exports" / "gold_categories").is_dir()
