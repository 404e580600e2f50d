"""Run one job from the command line.

    python -m cardwatch --list
    python -m cardwatch JOB FOLDER [--out PATH] [--show N]

The same file works with ``spark-submit``. ``FOLDER`` holds the tables as
``<table>.parquet``; with ``--out`` the result is written as Parquet (a new
path), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import backtest, drift, evaluation, features, labelled, models, monitoring, promotion, quality, repair, scoring, serving
from cardwatch.streaming import jobs as streaming

JOB_MODULES = [backtest, drift, evaluation, features, labelled, models, monitoring, promotion, quality, repair, scoring, serving, streaming]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every documented public function of the job modules whose first parameters are (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if params[:2] == ["spark", "folder"] and returns_frame and inspect.getdoc(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job (or list them); returns the exit status."""
    parser = argparse.ArgumentParser(prog="cardwatch", description="Run one cardwatch job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"cardwatch-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
