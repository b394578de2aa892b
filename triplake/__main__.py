"""Command-line entry for the lake's jobs: ``python -m triplake <job> ...``.

    python -m triplake trusted   --source DIR --lake ROOT --month 2024-03 [--mode replace]
    python -m triplake delivery  --source DIR --lake ROOT [--month full] [--tables a,b]
    python -m triplake trip_ingestion --source DIR --lake ROOT --trip-type yellow_tripdata --year 2024 [--month 03]
    python -m triplake geo_ingestion  --source DIR --lake ROOT

Arguments are checked with the same rules the request validation report
applies, before any Spark work starts. Each job prints one JSON line saying
what it wrote.
"""

from __future__ import annotations

import argparse
import json
import re
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators.filters import FULL
from .operators.requests import validate_requests
from .plans.context import Lake, Sources, ensure_checkpoint_dir


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="triplake")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("trusted", "delivery", "trip_ingestion", "geo_ingestion"):
        s = sub.add_parser(name)
        s.add_argument("--source", required=True, help="folder of the source tables")
        s.add_argument("--lake", required=True, help="root folder of the lake's layers")
        if name in ("trusted", "delivery", "trip_ingestion"):
            s.add_argument(
                "--month",
                default="full" if name == "delivery" else None,
                help="YYYY-MM ('full' for every month in delivery; two digits for trip_ingestion)",
            )
        if name in ("trusted", "delivery"):
            s.add_argument("--mode", choices=["append", "replace"], default="append", help="append adds rows; replace overwrites the months written")
        if name == "delivery":
            s.add_argument("--tables", default=None, help="comma-separated mart names (default: all three)")
        if name == "trip_ingestion":
            s.add_argument("--trip-type", required=True)
            s.add_argument("--year", required=True)
    return p


def check_arguments(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Why the validation report rejects these arguments (None when valid)."""
    row = [
        (
            0,
            args.job,
            getattr(args, "trip_type", None),
            getattr(args, "year", None),
            getattr(args, "month", None),
            getattr(args, "tables", None),
        )
    ]
    ddl = "request_id bigint, job string, trip_type string, year string, month string, tables string"
    return validate_requests(spark.createDataFrame(row, ddl)).first().error


def run(spark: SparkSession, argv: list[str]) -> dict:
    args = _parser().parse_args(argv)
    error = check_arguments(spark, args)
    if error is not None:
        raise SystemExit(f"invalid arguments: {error}")
    ensure_checkpoint_dir(spark)
    lake = Lake(root=args.lake)
    if args.job == "trusted":
        from .plans.trusted import build_trusted

        rows = build_trusted(spark, args.source, lake, args.month, mode=args.mode).count()
        return {"job": "trusted", "month": args.month, "rows": rows}
    if args.job == "delivery":
        from .plans.marts import build_marts

        trusted = spark.table(lake.qualified(lake.trusted_db, "yellow_tripdata"))
        if args.month != FULL and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", args.month):
            raise SystemExit(f"--month must be 'full' or YYYY-MM, got {args.month!r}")
        report = build_marts(spark, trusted, lake, args.month, args.tables, mode=args.mode)
        written = {r.mart: r.n for r in report.groupBy("mart").agg(F.sum("n_rows").alias("n")).collect()}
        return {"job": "delivery", "month": args.month, "rows": written}
    if args.job == "trip_ingestion":
        from .plans.ingest import ingest_trip_files

        pages = Sources(spark, args.source).table("listing_pages")
        manifest = ingest_trip_files(spark, pages, args.trip_type, args.year, args.month, f"{lake.root}/landing")
        return {"job": "trip_ingestion", "files": manifest.count()}
    from .plans.ingest import ingest_geo_files

    landed = Sources(spark, args.source).table("landed_files")
    receipts = ingest_geo_files(spark, landed, f"{lake.root}/landing")
    return {"job": "geo_ingestion", "objects": receipts.count()}


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("triplake").getOrCreate()
    print(json.dumps(run(spark, list(sys.argv[1:] if argv is None else argv))))


if __name__ == "__main__":
    main()
