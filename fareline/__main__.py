"""Run one job from the command line.

    python -m fareline <job> <tables_dir> [--state PATH] [--output PATH] [--show N]

The job's result is written as Parquet to ``--output`` and/or its first
``--show`` rows are printed.  Jobs that continue from their last run keep their
position in ``--state``.  The Spark session comes from the environment
(``spark-submit`` settings or the defaults of a local run).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fareline.plans import jobs


def job_names() -> list[str]:
    """Names of the runnable jobs (functions of ``(spark, tables_dir)``)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, write and/or show its result."""
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--state", help="folder of a job that continues where its last run ended")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = SparkSession.builder.appName(f"fareline-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **({"state": args.state} if args.state else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
