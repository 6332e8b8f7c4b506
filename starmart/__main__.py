"""Command line: rebuild a warehouse, or run one job and print or save its result.

    python -m starmart rebuild sales --tables /data/deliveries --root /data/warehouse/sales
    python -m starmart refresh --tables /data/deliveries --root /data/warehouse
    python -m starmart run monthly_growth --tables /data/deliveries [--out /data/marts/growth]
    python -m starmart list
"""

import argparse
import sys

from pyspark.sql import SparkSession

from .jobs import analytics, campaign, pipeline, quality, reports, sales
from .plans.deliveries import keep_current
from .plans.pipeline import rebuild
from .sources.store import preview

JOB_MODULES = (sales, campaign, reports, quality, pipeline, analytics)


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    rb = sub.add_parser("rebuild", help="rebuild a whole warehouse into a folder")
    rb.add_argument("pipeline", choices=["sales", "campaign"])
    rb.add_argument("--tables", required=True, help="folder of raw delivery tables")
    rb.add_argument("--root", required=True, help="output folder (shared storage on a cluster)")
    rf = sub.add_parser("refresh", help="bring the lasting databases 'sales' and 'campaign' up to date with delivered files")
    rf.add_argument("--tables", required=True, help="folder of raw delivery tables")
    rf.add_argument("--root", required=True, help="folder of the databases (shared storage on a cluster)")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("starmart").getOrCreate()
    if args.command == "rebuild":
        rebuild(spark, args.pipeline, args.tables, args.root).show(truncate=False)
        return 0
    if args.command == "refresh":
        keep_current(spark, args.tables, args.root).show(50, truncate=False)
        return 0
    table = jobs()
    if args.job not in table:
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    result = table[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        preview(result, 50).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
