"""Command line: list the jobs, or run one over a folder of Parquet tables.

    python -m casewise list
    python -m casewise run JOB DATA_DIR [--show N] [--output PATH]

Under ``spark-submit`` the session comes from the cluster's configuration and
``spark.checkpoint.dir`` must name a folder every executor can reach.  With
``--output`` the result is written as Parquet instead of shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from casewise.plans.registry import JOBS

    parser = argparse.ArgumentParser(prog="casewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the job's Parquet tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"casewise-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
