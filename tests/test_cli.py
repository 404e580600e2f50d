"""The command-line entry point."""

from __future__ import annotations

import tempfile

from cardwatch.__main__ import jobs, main


def test_cli_lists_and_runs_jobs(spark, sf001, capsys):
    names = jobs()
    assert {"prediction_stats", "point_in_time_join", "batch_scoring", "stream_prediction_log", "prediction_log_repair", "fallback_cause_audit"} <= set(names)
    assert main(["--list"]) == 0
    assert "prediction_stats" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stats"
    assert main(["prediction_stats", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
