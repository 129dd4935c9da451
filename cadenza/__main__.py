"""Run one job by name: python -m cadenza JOB INPUT_FOLDER [--output PATH] [OPTIONS].

Job options such as --top-n, --limit, --run-ts and --warehouse go to jobs that take them.
Without --output the first rows are shown; with it the full result is
written as Parquet. The session comes from spark-submit or the defaults of
the environment, so cluster settings (master, checkpoint folder, warehouse)
are taken from there.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from cadenza.plans import ingestion, learning, reports, sessions, warehouse

MODULES = [ingestion, warehouse, reports, sessions, learning]


def jobs() -> dict:
    """Every job of the plans modules that takes (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


#: Options that jobs may take, and how their values are read.
OPTIONS = {"top_n": int, "limit": int, "run_ts": datetime.fromisoformat, "warehouse": str, "k": int}


def job_options(job, args: argparse.Namespace) -> dict:
    """The given options, all of which `job` must take."""
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = set(given) - set(inspect.signature(job).parameters)
    if unknown:
        raise SystemExit(f"{job.__name__} takes no " + ", ".join(f"--{name.replace('_', '-')}" for name in sorted(unknown)))
    return given


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m cadenza", description="Run one song-catalogue job.")
    parser.add_argument("job", choices=sorted(available), metavar="JOB", help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    for name, read in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=read, help=f"{name} of the job, where it has one")
    args = parser.parse_args()
    options = job_options(available[args.job], args)
    spark = SparkSession.builder.appName(f"cadenza-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
