"""Run one named job over a data folder and write its result.

    spark-submit --py-files gurney.zip gurney/cli.py weekly_rates /data/trolleys /out/weekly
    python -m gurney.cli --list

The result is written as Parquet (or headed CSV with ``--format csv``) with
overwrite semantics at the output path.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from gurney.plans import (
    analysis, archive, exports, forecasts, geo, model, observations, pages, posterior, rates, statuses, store, thresholds, written,
)
from gurney.streaming import updates

MODULES = (observations, rates, thresholds, statuses, posterior, forecasts, analysis, pages, archive, store, exports, geo, model, written, updates)


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules that makes a DataFrame from a session and a data folder alone, by name.

    Where a job also exists in a form that writes its tables, that form is taken.
    """
    found = {}
    for module in MODULES:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(function)
                first, second, *rest = [*signature.parameters.values(), None, None]
                needed = [p for p in rest if p is not None and p.default is p.empty]
                if second is not None and (first.name, second.name) == ("spark", "data_dir") and not needed and signature.return_annotation == "DataFrame":
                    found[name] = function
    return found


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="gurney", description="Run a named job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in jobs():
        parser.error(f"unknown job {args.job!r}")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"gurney-{args.job}").getOrCreate()
    df = jobs()[args.job](spark, args.data_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
