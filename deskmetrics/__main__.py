"""Run a deskmetrics job from the command line (for example under ``spark-submit``).

    python -m deskmetrics list
    python -m deskmetrics run first_level_resolution --tables s3://bucket/desk --output s3://bucket/out/fls
    python -m deskmetrics run ticket_turnaround --tables /data/desk --show 20

``--tables`` is the folder holding ``<table>.parquet``. Without ``--output``
the first rows are printed. Jobs that store tables or keep stream progress
write under ``spark.checkpoint.dir``, which must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from deskmetrics.plans import jobs as batch_jobs
from deskmetrics.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job of the form ``job(spark, location) -> DataFrame``, by name."""
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "location"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m deskmetrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result as Parquet here (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"deskmetrics-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
