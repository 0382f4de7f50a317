"""The command-line runner."""

import pytest

from orderloom.__main__ import available_jobs, main


def test_every_job_is_available_and_helpers_are_not():
    jobs = available_jobs()
    assert {"revenue_by_city", "medallion_backfill", "stream_ingest", "daily_revenue_forecast"} <= set(jobs)
    assert "latest_run_id" not in jobs
    assert len(jobs) >= 57


def test_list_and_run(capsys, spark, sf001, tmp_path):
    assert main(["list"]) == 0
    assert "revenue_by_city" in capsys.readouterr().out
    out = tmp_path / "result"
    assert main(["revenue_by_month", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
