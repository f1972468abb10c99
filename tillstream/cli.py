"""Retail sales and order jobs on Spark."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillstream import schemas
from tillstream.catalog import QUERIES, has_output_param
from tillstream.operators.sales import SALES_SCHEMA
from tillstream.plans.loading.account_history import AccountHistory
from tillstream.plans.loading.history import load_history
from tillstream.plans.loading.orders import inspect_customers
from tillstream.plans.loading.prepare import prepare_exports
from tillstream.plans.loading.sales_export import (
    SalesExport,
    union_history_and_live_sales,
)
from tillstream.plans.loading.star_schema import SalesStarSchema
from tillstream.reporting import log, preview, show_all
from tillstream.session import build_session
from tillstream.sinks.stores import STORE_KINDS, Store
from tillstream.sinks.tables import publish
from tillstream.sources.csv_files import read_customers, read_numbered_lines
from tillstream.sources.topics import EARLIEST, LATEST, Topic, open_topic
from tillstream.streaming import feeds, runner, watch
from tillstream.streaming.orders import application
from tillstream.streaming.orders.customers import RefreshingTotals
from tillstream.streaming.shopping import compaction, end_to_end, ingest

_FEEDS = {"shopping": feeds.SHOPPING_FEED, "orders": feeds.ORDERS_FEED}

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Validate, sort, profile and re-export raw sales exports."""
    prepare_exports(read_numbered_lines(spark, args.input), args.output)


def _feed(spark: SparkSession, args: Arguments) -> None:
    """Replay a folder of CSV files to a topic and exit once all have been sent."""
    send_files = _FEEDS[args.feed].send_files
    send_files(
        args.input,
        _open_topic(spark, args),
        args.checkpoint,
        args.rate,
        args.files_per_batch,
    )


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Print every message in a topic without truncation."""
    topic = _open_topic(spark, args)
    watch.start_watch(
        topic, args.checkpoint, args.start, args.interval
    ).awaitTermination()


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the shopping topic into the sales table."""
    topic = _open_topic(spark, args)
    store = _open_store(spark, args, "sales", SALES_SCHEMA)
    starting_offsets = args.start
    if args.start_time:
        starting_offsets = topic.pinned_offsets(args.start_time, args.checkpoint)
    ingest.start_ingest(
        topic,
        store.append,
        args.checkpoint,
        args.interval,
        starting_offsets,
        args.day_first,
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the messages skipped by an ingest with this checkpoint and start time."""
    topic = _open_topic(spark, args)
    offsets = topic.pinned_offsets(args.start_time, args.checkpoint)
    ingest.backfill(
        topic, offsets, _open_store(spark, args, "sales", SALES_SCHEMA), args.day_first
    )


def _load_history(spark: SparkSession, args: Arguments) -> None:
    """Bulk-load historical invoice lines from Parquet into the sales table."""
    lines_df = spark.read.schema(schemas.SHOPPING_SCHEMA).parquet(args.input)
    load_history(lines_df, _open_store(spark, args, "sales", SALES_SCHEMA), args.name)


def _load_star(spark: SparkSession, args: Arguments) -> None:
    """Load invoice lines from Parquet into the star schema used by the dashboards."""
    lines_df = spark.read.schema(schemas.SHOPPING_SCHEMA).parquet(args.input)
    SalesStarSchema(spark, args.output).load(lines_df, args.name)


def _load_accounts(spark: SparkSession, args: Arguments) -> None:
    """Merge a full customer snapshot into the account history."""
    history = AccountHistory(spark, f"{args.output}/account_history")
    history.merge(read_customers(spark, args.input), args.number)


def _export_sales(spark: SparkSession, args: Arguments) -> None:
    """Export historical and live sales as date-sorted CSV, replacing the previous export."""
    SalesExport(spark, args.output).replace(
        union_history_and_live_sales(spark, args.tables)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact new batches of a file-based sales table into a few files sorted by date."""
    source, target = (
        ingest.get_sales_store(spark, folder) for folder in (args.input, args.output)
    )
    compaction.compact_sales(source, target, f"{args.output}/checkpoint")


def _orders(spark: SparkSession, args: Arguments) -> None:
    """Store raw orders from the orders topic and log running totals by source and state."""
    application.run_orders_application(
        _open_topic(spark, args),
        inspect_customers(spark, args.customers),
        _open_store(spark, args, "raw", application.RAW_ORDERS_SCHEMA),
        _open_store(spark, args, "totals", application.TOTALS_LOG_SCHEMA),
        args.checkpoint,
        args.interval,
        args.start,
    )


def _refreshing_totals(spark: SparkSession, args: Arguments) -> None:
    """Maintain totals by source and state using a periodically replaced customers file."""
    messages_df = _open_topic(spark, args).stream(args.start, args.checkpoint)
    with RefreshingTotals(spark, args.output, args.customers) as totals:
        totals.refresh()
        totals.start(messages_df, args.checkpoint, args.interval).awaitTermination()
    show_all("Current totals", totals.totals())


def _run_exports_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the end-to-end pipeline from raw sales exports to a sales table."""
    store = end_to_end.carry_exports(
        read_numbered_lines(spark, args.input), args.output, args.rate
    )
    totals_df = end_to_end.compute_daily_control_totals(store.read())
    preview("Daily control totals", totals_df.orderBy("invoice_date"), args.rows)


def _run_orders_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the end-to-end pipeline from a folder's new order files to stored orders and totals."""
    customers_df = read_customers(spark, args.customers)
    totals_df = application.ingest_order_files(
        args.input, customers_df, args.output, args.files_per_batch
    )
    preview("Current totals", totals_df, args.rows)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a job or report from the catalog on a data folder."""
    query = QUERIES[args.name]
    folders = (args.tables, args.output) if has_output_param(query) else (args.tables,)
    result_df = query(spark, *folders)
    if args.output:
        result_df = publish(result_df, f"{args.output}/result")
    preview(args.name, result_df, args.rows)


def _open_topic(spark: SparkSession, args: Arguments) -> Topic:
    name = args.topic_name or _FEEDS[args.feed].topic_name
    return open_topic(spark, name, args.topic, dict(args.topic_option))


def _open_store(
    spark: SparkSession, args: Arguments, prefix: str, schema: str
) -> Store:
    def get_arg(name: str):
        return getattr(args, f"{prefix}_{name}")

    options = dict(get_arg("option"))
    if get_arg("user"):
        options["user"] = get_arg("user")
    if get_arg("password_env"):
        options["password"] = os.environ[get_arg("password_env")]
    store_factory = STORE_KINDS[get_arg("kind")]
    return store_factory(spark, get_arg("location"), get_arg("table"), schema, options)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_rate(text: str) -> float | None:
    return feeds.UNLIMITED if text == "unlimited" else float(text)


def _add_key_value_arg(parser: Parser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_topic_args(parser: Parser, feed: str | None = None) -> None:
    if feed:
        parser.set_defaults(feed=feed)
    else:
        parser.add_argument("feed", choices=_FEEDS)
    parser.add_argument("--topic", required=True, help="kafka://host:port or a folder")
    parser.add_argument("--topic-name", help="if it is not the feed's usual one")
    _add_key_value_arg(parser, "--topic-option", "option of the Kafka connector")
    parser.add_argument(
        "--checkpoint", required=True, help="folder that keeps the progress"
    )


def _add_stream_args(parser: Parser, interval: str) -> None:
    parser.add_argument("--start", choices=(EARLIEST, LATEST), default=EARLIEST)
    parser.add_argument(
        "--interval", default=interval, help="between batches (%(default)s)"
    )
    parser.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=runner.AVAILABLE_NOW,
        help="end after the messages that are there now",
    )


def _add_store_args(parser: Parser, prefix: str, default_table: str) -> None:
    parser.add_argument(f"--{prefix}-kind", choices=STORE_KINDS, default="folder")
    parser.add_argument(
        f"--{prefix}-location", required=True, help="folder, JDBC URL or keyspace"
    )
    parser.add_argument(
        f"--{prefix}-table", default=default_table, help="(%(default)s)"
    )
    parser.add_argument(f"--{prefix}-user", help="database user")
    parser.add_argument(
        f"--{prefix}-password-env", help="variable that holds the user's password"
    )
    _add_key_value_arg(
        parser, f"--{prefix}-option", "option of Spark's writer for the store"
    )


def _add_sales_ingest_args(parser: Parser) -> None:
    _add_topic_args(parser, "shopping")
    _add_store_args(parser, "sales", schemas.SALES_TABLE)
    parser.add_argument(
        "--day-first", action="store_true", help="dates are sent like 5/8/2024"
    )


def _add_folder_args(parser: Parser) -> None:
    parser.add_argument("--input", required=True, help="folder of CSV files")
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_rate_arg(parser: Parser, default: float | None) -> None:
    help_text = "messages per second, or 'unlimited'"
    parser.add_argument("--rate", type=_parse_rate, default=default, help=help_text)


def build_parser() -> Parser:
    """Build the argument parser with one subcommand per entry point."""
    parser = Parser(prog="tillstream", description=__doc__)
    _add_key_value_arg(parser, "--conf", "Spark setting")
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark itself (%(default)s)"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (%(default)s)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs and reports of the catalog.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_folder_args(add_command("prepare", _prepare))

    command = add_command("feed", _feed)
    _add_topic_args(command)
    _add_rate_arg(command, feeds.DEFAULT_RATE)
    command.add_argument("--input", required=True, help="CSV file or folder")
    command.add_argument("--files-per-batch", type=int)

    command = add_command("consume", _consume)
    _add_topic_args(command)
    _add_stream_args(command, runner.SHOPPING_INTERVAL)

    command = add_command("ingest", _ingest)
    _add_sales_ingest_args(command)
    _add_stream_args(command, runner.SHOPPING_INTERVAL)
    command.add_argument("--start-time", help="start at this UTC time instead")

    command = add_command("backfill", _backfill)
    _add_sales_ingest_args(command)
    command.add_argument(
        "--start-time", required=True, help="UTC time that the ingest starts at"
    )

    command = add_command("load-history", _load_history)
    _add_store_args(command, "sales", schemas.SALES_TABLE)
    command.add_argument("--input", required=True, help="Parquet file or folder")
    command.add_argument("--name", default="history", help="a name is loaded only once")

    command = add_command("load-star", _load_star)
    command.add_argument("--input", required=True, help="Parquet file or folder")
    command.add_argument(
        "--output", required=True, help="folder of the facts and dimensions"
    )
    command.add_argument("--name", required=True, help="a name is loaded only once")

    command = add_command("load-accounts", _load_accounts)
    _add_folder_args(command)
    command.add_argument(
        "--number", type=int, required=True, help="of the export, rising from 1"
    )

    command = add_command("export-sales", _export_sales)
    command.add_argument("--tables", required=True, help="data folder")
    command.add_argument(
        "--output", required=True, help="folder that gets the subfolder sales"
    )

    command = add_command("compact", _compact)
    command.add_argument("--input", required=True, help="location of the sales table")
    command.add_argument(
        "--output", required=True, help="another folder, for the compacted table"
    )

    command = add_command("orders", _orders)
    _add_topic_args(command, "orders")
    _add_stream_args(command, runner.ORDERS_INTERVAL)
    _add_store_args(command, "raw", schemas.RAW_ORDERS_TABLE)
    _add_store_args(command, "totals", schemas.TOTALS_LOG_TABLE)
    command.add_argument("--customers", required=True, help="CSV file or folder")

    command = add_command("refreshing-totals", _refreshing_totals)
    _add_topic_args(command, "orders")
    _add_stream_args(command, runner.ORDERS_INTERVAL)
    command.add_argument("--customers", required=True, help="CSV file or folder")
    command.add_argument(
        "--output", required=True, help="folder for totals and waiting orders"
    )

    command = add_command("carry-exports", _run_exports_pipeline)
    _add_folder_args(command)
    _add_rate_arg(command, feeds.UNLIMITED)

    command = add_command("carry-orders", _run_orders_pipeline)
    _add_folder_args(command)
    command.add_argument("--customers", required=True, help="CSV file or folder")
    command.add_argument("--files-per-batch", type=int)

    command = add_command("run", _run)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--tables", required=True, help="data folder")
    command.add_argument(
        "--output", help="folder that keeps this job's tables and progress"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"tillstream {args.command}", dict(args.conf))
    spark.sparkContext.setLogLevel(args.log_level)
    args.run(spark, args)
