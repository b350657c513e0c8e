"""Run one job from the command line (or through spark-submit).

    python -m lexpulse quality_weekly s3://bucket/raw --output s3://bucket/out/quality_weekly
    python -m lexpulse --list

Without --output the first rows are printed. The session comes from the
environment (spark-submit settings or spark-defaults); set
spark.checkpoint.dir to a shared folder for the jobs that store tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lexpulse.plans import jobs


def available_jobs() -> dict:
    """Every public job function taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"] and name != "model":
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexpulse", description="Run a product-quality job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the four raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this path (overwrite)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = SparkSession.builder.appName(f"lexpulse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
