"""Run one job from the command line.

    python -m quillstone JOB DATA_ROOT [--show N] [--output PATH]

JOB is the name of a function in ``quillstone.jobs`` (for example
``hours_report`` or ``log_report``); DATA_ROOT is the folder holding the raw
tables.  The result is printed (``--show``) or written as Parquet (``--output``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quillstone.jobs import logs, streams, timesheets, warehouse

JOB_MODULES = (warehouse, timesheets, logs, streams)


def find_job(name: str):
    """The job function of that name, or None."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m quillstone", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_root")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the whole result as Parquet to this path")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"quillstone-{args.job}").getOrCreate()
    result = job(spark, args.data_root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
