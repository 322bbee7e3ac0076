"""Command line: run the refresh over a live location, or one job over a folder of tables.

    python -m tripflow refresh --source s3a://bucket/nyctlc/yellow --lakehouse s3a://bucket/taxi
    python -m tripflow job gold_hourly /data/tables [--show 30]
    python -m tripflow list

Submit it with ``spark-submit`` (or run it where a Spark session can start);
the session's own settings decide checkpoint and warehouse locations.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripflow.plans import jobs, refresh
from tripflow.plans.tables import Lakehouse
from tripflow.sources.location import load_objects
from tripflow.sources.records import year_pattern


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "read_table"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="rebuild all seven tables from a Parquet location")
    run.add_argument("--source", required=True, help="root of the puYear=/puMonth= folders")
    run.add_argument("--lakehouse", required=True, help="storage root of the layer tables")
    run.add_argument("--year", type=int, default=2019, help="partition year to load")
    run.add_argument("--database", default=None, help="optional prefix of the namespaces")
    run.add_argument("--checksums", action="store_true", help="compute object checksums")
    job = sub.add_parser("job", help="run one job over a folder of input tables")
    job.add_argument("name", choices=_job_names())
    job.add_argument("folder", help="folder holding <table>.parquet inputs")
    job.add_argument("--show", type=int, default=20, help="rows to print")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return

    spark = SparkSession.builder.appName("tripflow").getOrCreate()
    if args.command == "refresh":
        lakehouse = Lakehouse(args.lakehouse, args.database)
        outcomes = load_objects(spark, args.source, lakehouse, year_pattern(args.year), args.checksums)
        outcomes.groupBy("outcome").count().show()
        refresh.rebuild(spark, lakehouse).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.folder).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
