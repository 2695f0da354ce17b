"""Command line: build the warehouse, run any job, or query the stored tables with SQL.

    spark-submit -m railpulse build-warehouse --source /data/raw --warehouse /data/warehouse
    spark-submit -m railpulse build-warehouse --inputs inputs.json --warehouse /data/warehouse
    spark-submit -m railpulse build-warehouse --source /data/raw --warehouse /data/warehouse --table passengers
    spark-submit -m railpulse report gap-ridership --warehouse /data/warehouse --year 2019 --top 20
    spark-submit -m railpulse run day_night_gap_ridership --source /data/raw --show 20
    spark-submit -m railpulse run departures_per_hour --source /data/raw --output /data/reports/dph
    spark-submit -m railpulse sql --warehouse /data/warehouse "SELECT * FROM population LIMIT 5"
    spark-submit -m railpulse list

``--source`` is a folder holding the raw tables as ``<table>.parquet``; ``--inputs`` names a JSON spec of
formats and paths per raw table (see :mod:`railpulse.sources.inputs`), for feeds delivered as JSON or CSV. Jobs that store intermediate tables
write them below the session's ``spark.checkpoint.dir``, which must be a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import DataFrame, SparkSession

from railpulse import jobs
from railpulse.plans import warehouse
from railpulse.sources import store
from railpulse.sources.inputs import read_inputs
from railpulse.sources.raw import RawTables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _emit(df: DataFrame, output: str | None, show: int) -> None:
    if output:
        df.write.mode("overwrite").parquet(output)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-warehouse", help="build, store and check the four tables")
    src = b.add_mutually_exclusive_group(required=True)
    src.add_argument("--source")
    src.add_argument("--inputs")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--table", choices=warehouse.TABLE_NAMES, help="rebuild this table only and leave the others as stored")
    r = sub.add_parser("run", help="run one job and show or store its result")
    r.add_argument("job", choices=job_names())
    r.add_argument("--source", required=True)
    r.add_argument("--output")
    r.add_argument("--show", type=int, default=20)
    p = sub.add_parser("report", help="a report from the stored tables alone")
    p.add_argument("name", choices=["top-areas", "gap-ridership"])
    p.add_argument("--warehouse", required=True)
    p.add_argument("--year", type=int, default=2021)
    p.add_argument("--top", type=int, default=10)
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)
    q = sub.add_parser("sql", help="SQL over the stored stations, timetables, population and passengers")
    q.add_argument("--warehouse", required=True)
    q.add_argument("query")
    q.add_argument("--output")
    q.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the available jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"railpulse {args.command}").getOrCreate()
    if args.command == "build-warehouse":
        if args.inputs:
            with open(args.inputs, encoding="utf-8") as f:
                inputs = read_inputs(spark, json.load(f))
        else:
            raw = RawTables(spark, args.source)
            inputs = {name: getattr(raw, name) for name in jobs.RAW_TABLES}
        if args.table:
            warehouse.refresh_table(inputs, args.warehouse, args.table)
        else:
            warehouse.build_warehouse(spark, inputs, args.warehouse).show(truncate=False)
    elif args.command == "report":
        if args.name == "top-areas":
            found = warehouse.stored_top_areas(spark, args.warehouse, args.top)
        else:
            found = warehouse.stored_gap_ridership(spark, args.warehouse, args.year, args.top)
        _emit(found, args.output, args.show)
    elif args.command == "run":
        _emit(getattr(jobs, args.job)(spark, args.source), args.output, args.show)
    elif args.command == "sql":
        _emit(store.sql_over_warehouse(spark, args.warehouse, args.query), args.output, args.show)


if __name__ == "__main__":
    main()
