"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import tempfile

from marketlens.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"daily_sales", "kpi_summary", "full_refresh_run", "streaming_daily_sales"} <= listed
    assert "load_raw" not in listed and set(jobs()) == listed


def test_runs_a_job_to_a_new_path(spark, data_dir, scratch):
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch) + "/kpi"
    assert main(["run", "kpi_summary", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
