"""Command-line interface for the batch jobs and named queries. Also runs under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelscope.jobs.dashboard import (
    export_descriptive_reports,
    load_raw_tables,
    refresh_dashboard,
)
from parcelscope.marts.views import register_all_views
from parcelscope.models.comparison import standard_learners
from parcelscope.models.forest import MAX_TRAINING_ROWS
from parcelscope.plans.catalog import get_named_queries
from parcelscope.session import build_session
from parcelscope.sources.csv_files import read_raw_tables
from parcelscope.sources.schemas import CORE_TABLES

MAX_DISPLAY_ROWS = 50


def _parse_file_argument(argument: str) -> tuple[str, str]:
    table_name, _, file_name = argument.partition("=")
    if table_name not in CORE_TABLES or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=FILE, where TABLE is one of {', '.join(CORE_TABLES)}"
        )
    return table_name, file_name


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("raw_dir", help="folder with the eight CSV tables")
    input_parser.add_argument(
        "--file",
        type=_parse_file_argument,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="name of a table's file",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="parcelscope", description="Marketplace order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[input_parser],
        help="train the models and publish all dashboard files",
    )
    refresh_parser.add_argument("output_dir")
    refresh_parser.add_argument(
        "--sample-orders", type=int, metavar="N", help="use only the N earliest orders"
    )
    refresh_parser.add_argument(
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        metavar="N",
        help="size of the forest's sample",
    )
    reports_parser = subparsers.add_parser(
        "reports",
        parents=[input_parser],
        help="publish the six reports that need no model",
    )
    reports_parser.add_argument("output_dir")
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[input_parser, output_parser],
        help="run Spark SQL over the raw tables and the marts",
    )
    sql_parser.add_argument("statement")
    query_parser = subparsers.add_parser(
        "query",
        parents=[output_parser],
        help="run a named query on a folder of Parquet tables",
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    subparsers.add_parser("list", help="list the named queries")
    return parser


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return

    spark = build_session()
    if args.command == "refresh":
        learners = standard_learners(args.max_training_rows)
        refresh_dashboard(
            spark,
            args.raw_dir,
            args.output_dir,
            args.sample_orders,
            dict(args.file),
            learners,
        )
    elif args.command == "reports":
        export_descriptive_reports(
            spark,
            load_raw_tables(spark, args.raw_dir, None, dict(args.file)),
            args.output_dir,
        )
    elif args.command == "sql":
        register_all_views(read_raw_tables(spark, args.raw_dir, dict(args.file)))
        _write_or_show(spark.sql(args.statement), args.output)
    else:
        _write_or_show(
            get_named_queries()[args.name](spark, args.data_dir), args.output
        )
