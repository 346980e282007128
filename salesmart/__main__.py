"""Command-line entry point, for ``spark-submit`` or ``python -m salesmart``.

    spark-submit --py-files salesmart.zip salesmart/__main__.py revenue_by_region /data/sales --output /data/out/rbr
    python -m salesmart --list

The session comes from the submitting environment (``SparkSession.builder.getOrCreate()``), so
cluster settings given to ``spark-submit`` apply. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesmart import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one salesmart job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.data:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data)
    if args.output:
        result.write.mode("errorifexists").option("compression", "snappy").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
