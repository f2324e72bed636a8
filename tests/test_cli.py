"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from gurney import cli
from gurney.plans import rates


def test_runs_a_job_and_writes_it(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="gurney-cli-"), "weekly")
    assert cli.main(["weekly_rates", small_dir, out], spark=spark) == 0
    back = spark.read.parquet(out)
    assert back.exceptAll(rates.weekly_rates(spark, small_dir)).count() == 0


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"credible_bands", "colour_report_extract", "daily_update_stream"} <= set(names)
    assert cli.jobs()["weekly_rates"].__module__ == "gurney.plans.written"
