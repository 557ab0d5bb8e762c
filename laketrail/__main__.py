"""Run a lake job on a lasting lake, or one query, and store its result.

    python -m laketrail extract s3a://bucket/lake jdbc:postgresql://host/shop customers products orders --partition-column id
    python -m laketrail ingest s3a://bucket/lake s3a://bucket/landing/listings
    python -m laketrail refresh s3a://bucket/lake --jdbc-url jdbc:postgresql://host/warehouse
    spark-submit --py-files laketrail.zip laketrail/__main__.py \\
        query plans.shop:sales_by_customer_query s3a://bucket/exports s3a://bucket/out/sales_by_customer

``extract`` copies whole database tables into the raw zone as CSV. ``ingest`` appends the coins of saved
listing responses (JSON documents) to the snapshot table, each response once. ``refresh`` takes a lake from the CSV exports in its raw zone to stored reports and marts.
``query`` runs a function of (spark, tables_dir), named by module path under the package, and
writes the result to the output path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from laketrail import schemas
from laketrail.plans import jobs
from laketrail.session import apply_scale_settings
from laketrail.sources.jdbc import extract_to_raw, read_jdbc
from laketrail.sources.lake import Lake, read_listing_responses


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="laketrail", description=__doc__.splitlines()[0])
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="raw CSV exports to stored reports and marts")
    refresh.add_argument("lake_root", help="folder holding the raw, processed and curated zones")
    refresh.add_argument("--jdbc-url", help="also replace the coin marts in this database")
    refresh.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE")
    extract = commands.add_parser("extract", help="database tables to CSV exports in the raw zone")
    extract.add_argument("lake_root")
    extract.add_argument("jdbc_url")
    extract.add_argument("tables", nargs="+")
    extract.add_argument("--partition-column", help="whole-number column by whose ranges tables are read in parallel")
    extract.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE")
    ingest = commands.add_parser("ingest", help="saved listing responses to the coin snapshot table")
    ingest.add_argument("lake_root")
    ingest.add_argument("responses", help="folder of JSON documents")
    ingest.add_argument("--snapshots", help="the snapshot table; by default coin_snapshots in the processed zone")
    ingest.add_argument("--currency", default="USD")
    query = commands.add_parser("query", help="run one query over a folder of tables")
    query.add_argument("function", help="module:function under laketrail, e.g. plans.shop:sales_by_customer_query")
    query.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    query.add_argument("output", help="where to store the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"laketrail {args.command}").getOrCreate()
    apply_scale_settings(spark, args.shuffle_partitions)
    properties = dict(p.split("=", 1) for p in getattr(args, "jdbc_property", []))
    if args.command == "extract":
        for table in args.tables:
            source = read_jdbc(spark, args.jdbc_url, table, args.partition_column, properties=properties)
            extract_to_raw(source, Lake(args.lake_root), table)
        return
    if args.command == "ingest":
        lake = Lake(args.lake_root)
        responses = read_listing_responses(spark, args.responses, schemas.LISTING_RESPONSES)
        jobs.run_listing_ingestion(spark, responses, args.snapshots or lake.processed("coin_snapshots"), lake, args.format, args.currency)
        return
    if args.command == "refresh":
        jobs.refresh_lake(spark, Lake(args.lake_root), args.format, args.jdbc_url, properties)
        return
    module_name, func_name = args.function.split(":", 1)
    func = getattr(importlib.import_module(f"laketrail.{module_name}"), func_name)
    func(spark, args.tables_dir).write.format(args.format).mode("overwrite").save(args.output)


if __name__ == "__main__":
    main()
