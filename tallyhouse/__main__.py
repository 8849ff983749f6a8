"""Command line: run one job over a folder of extracts.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/tallyhouse --py-files tallyhouse.zip \\
        tallyhouse/__main__.py refresh_warehouse s3://bucket/extracts/2026-01-01
    python -m tallyhouse revenue_by_category /data/extracts --output /data/reports/revenue_by_category

Without --output the result is printed (up to --rows rows).  The session comes
from spark-submit or the environment; spark.checkpoint.dir must name a folder
every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyhouse import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run a warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the extracts as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyhouse {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
