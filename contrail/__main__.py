"""Run one named job from the command line and store its result as Parquet.

    python -m contrail JOB INPUT_FOLDER OUTPUT_FOLDER

JOB is any function of ``contrail.jobs`` (``python -m contrail --list``).
The session comes from spark-submit or the local defaults; set
spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from contrail import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="new folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs.__all__):
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.input and args.output):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_FOLDER are required")
    if args.job not in jobs.__all__:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.input).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
