"""Run one job from the command line.

    python -m orderloom list
    python -m orderloom revenue_by_city /data/tables --show 20
    python -m orderloom medallion_backfill /data/tables --out /data/reports/backfill
    python -m orderloom medallion_backfill /data/tables --warehouse /data/warehouse
    python -m orderloom saved_queries_run /data/tables --warehouse /data/warehouse

The job reads the tables under the folder; ``--out`` writes its result as
Parquet, otherwise ``--show`` prints the first rows.  With ``--warehouse`` a job
loads into, or reads from, tables that later commands find again.  Spark settings come from
the usual places (spark-submit options, spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderloom.jobs import (
    audit_reports, extract_jobs, layer_reports, load_jobs, message_jobs, output_jobs, raw_reports,
    revenue_reports, silver_reports, stream_jobs, warehouse_jobs,
)

MODULES = [silver_reports, raw_reports, layer_reports, extract_jobs, message_jobs, load_jobs,
           output_jobs, stream_jobs, audit_reports, warehouse_jobs, revenue_reports]


def available_jobs() -> dict:
    """Job name -> function, for every public (spark, folder) function of the job modules."""
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderloom")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--warehouse", help="folder of a lasting warehouse, for the jobs that load or query one")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} does not use a warehouse")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderloom-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
