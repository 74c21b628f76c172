"""Command line: run the listing jobs on a CSV file or a landed-rows Parquet table.

    python -m lotwash validate  --input landing/listings.csv
    python -m lotwash etl       --input landing/listings.csv --output lake/curated \\
                                [--table curated_listings] [--cutoff 2020-01-01]
    python -m lotwash analytics --input landing/listings.csv --output lake/make_summary
    python -m lotwash daily     --input landing/listings.csv --output lake/curated \\
                                --summary lake/make_summary [--cutoff 2020-01-01]

On a cluster, ship the package (--py-files) and submit lotwash/__main__.py with the
same arguments.

Inputs ending in .csv (or with --format csv) are read as headered CSV with the feed's
header names; anything else as Parquet with the landed-rows cell columns. A failing
gate prints the report and exits with status 1 before anything is written.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.csvtext import repeated_names, split_fields
from lotwash.operators import quality as q
from lotwash.plans import listings as lp
from lotwash.sources.files import read_csv, read_csv_headers


def _read(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    if (fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")) == "csv":
        return read_csv(spark, path)
    return spark.read.parquet(path)


def _repeated_headers(spark: SparkSession, path: str, fmt: str | None) -> int:
    """The most repeated names in the header of any CSV file of the input."""
    if (fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")) != "csv":
        return 0
    repeated = repeated_names(split_fields(F.col("header_line")))
    return read_csv_headers(spark, path).agg(F.max(repeated)).first()[0] or 0


def _targets(args: argparse.Namespace) -> lp.LoadTargets:
    table_path = args.table_path or args.output.rstrip("/") + "_table"
    return lp.LoadTargets(args.output, args.table, table_path)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="lotwash", description="Used-car listing jobs on Spark")
    sub = top.add_subparsers(dest="command", required=True)
    for name in ("validate", "etl", "analytics", "daily"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="CSV file or folder, or landed-rows Parquet")
        p.add_argument("--format", choices=("csv", "parquet"), help="input format (default from the name)")
        if name != "validate":
            p.add_argument("--output", required=True, help="output folder")
        if name in ("etl", "daily"):
            p.add_argument("--table", default="curated_listings", help="catalog table to publish")
            p.add_argument("--table-path", help="table location (default: <output>_table)")
            p.add_argument("--cutoff", help="drop rows audited before this YYYY-MM-DD date")
            p.add_argument("--as-of-year", type=int, help="the run's year (default: this year)")
        if name == "daily":
            p.add_argument("--summary", required=True, help="folder of the per-make summary file")
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = spark or SparkSession.builder.appName(f"lotwash-{args.command}").getOrCreate()
    rows = _read(spark, args.input, args.format)
    try:
        if args.command == "validate":
            report = q.raw_gate(lp.as_cells(rows), repeated_headers=_repeated_headers(spark, args.input, args.format))
            report.orderBy("position").show(truncate=False)
            q.enforce(report)
        elif args.command == "etl":
            out = lp.run_etl(spark, rows, _targets(args), args.as_of_year, None, args.cutoff)
            print(f"published {out.count()} curated rows to {args.table}")
        elif args.command == "analytics":
            res = lp.run_analytics(rows, args.output)
            print(f"summary written to {res.summary_path}; pairs {res.pair_count}; "
                  f"make and year groups {res.make_year_groups}")
        else:
            out = lp.run_daily(spark, rows, _targets(args), args.summary, args.as_of_year, None, args.cutoff,
                               repeated_headers=_repeated_headers(spark, args.input, args.format))
            print(f"published {out.count()} curated rows to {args.table}")
    except q.GateFailure as failure:
        print(f"gate failed: {failure}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
