"""Run one ledger job from the command line and write its result as Parquet.

    python -m ledgerline monthly_summary /data/ledger /data/out/monthly_summary
    python -m ledgerline --list

The job reads the stored tables from the input folder; write jobs publish
into the shared folder of the session (spark.checkpoint.dir) as well.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import ledger_jobs, maintenance, quality, reports, requests, streams, views

MODULES = (views, reports, quality, requests, ledger_jobs, maintenance, streams)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, path)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "path"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledger job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("input", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, for a local run")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}")
    from pyspark.sql import SparkSession

    from ledgerline.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    jobs[args.job](spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
