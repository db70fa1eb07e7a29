"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from lakeledger.__main__ import jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "cohort_net_liability_end_to_end:" in out and len(jobs()) == len(out.strip().splitlines())


def test_job_writes_parquet(spark, small):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    assert main(["storage_by_schema", small, "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["account_name", "table_schema"]
