"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date

from custlake import commands, config
from custlake.functions.dates import today
from custlake.functions.text import EMAIL_PATTERNS
from custlake.plans.guard import MIN_ROW_COUNT_RATIO
from custlake.queries import discover_queries
from custlake.session import build_session
from custlake.sinks.compaction import TARGET_FILE_BYTES
from custlake.sinks.files import WRITE_OPTIONS
from custlake.sources.documents import COLLECTION_FORMATS, CONFLICT_RULES
from custlake.sources.jdbc import CREDENTIAL_VARIABLES, JdbcSource
from custlake.workspace import discard_scratch

STREAMS = (
    "customers",
    "change-log",
    "order-fact",
    "daily-revenue",
    "customer-totals",
    "spells",
    "conversions",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("custlake").setLevel(args.log_level)
    spark = build_session(
        getattr(args, "job_name", None) or f"custlake {args.command}", dict(args.conf)
    )
    try:
        args.run(spark, args)
    finally:
        discard_scratch(spark)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="custlake", description="Run a job of the customer analytics lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        options.set_defaults(run=handler)
        needs_root = name not in ("silver", "gold", "query")
        options.add_argument(
            "--root", required=needs_root, help="the folder that holds all environments"
        )
        for add_options in (_add_common_options, *option_groups):
            add_options(options)
        return options

    add_command(
        "refresh",
        commands.refresh_environment,
        _add_source_options,
        _add_collection_options,
        _add_date_option,
        _add_shrink_option,
    )

    options = add_command(
        "guarded-refresh", commands.refresh_from_deliveries, _add_date_option
    )
    options.add_argument(
        "--customers", required=True, help="a full customer extract as Parquet"
    )
    options.add_argument(
        "--orders", required=True, help="a full order extract as Parquet"
    )
    options.add_argument(
        "--min-share",
        type=float,
        default=MIN_ROW_COUNT_RATIO,
        help="of the rows in the last published run",
    )

    options = add_command(
        "ingest-databases", commands.ingest_databases, _add_source_options
    )
    options.add_argument(
        "--table-types",
        nargs="+",
        help='such as "BASE TABLE"; default: tables and views alike',
    )

    add_command(
        "ingest-collections", commands.ingest_collections, _add_collection_options
    )

    options = add_command("crawl", commands.crawl_folders)
    options.add_argument("--folders", nargs="+", help="default: the whole landing zone")

    options = add_command(
        "silver",
        commands.publish_silver,
        _add_job_options,
        _add_date_option,
        _add_shrink_option,
    )
    options.add_argument("--email-policy", choices=EMAIL_PATTERNS, default="lenient")

    add_command(
        "gold",
        commands.publish_gold,
        _add_job_options,
        _add_date_option,
        _add_shrink_option,
    )
    add_command("verify", commands.verify_layers, _add_date_option)

    options = add_command(
        "order-months", commands.publish_order_months, _add_date_option
    )
    options.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="default: all months"
    )

    options = add_command("merge-customers", commands.merge_customers, _add_date_option)
    options.add_argument(
        "--extract", required=True, help="a full customer extract as Parquet"
    )

    options = add_command("merge-orders", commands.merge_orders, _add_date_option)
    options.add_argument(
        "--updates", required=True, help="the order change log as Parquet"
    )

    add_command("merged-profile", commands.publish_profile)

    options = add_command("gate-orders", commands.gate_orders, _add_date_option)
    options.add_argument(
        "--load",
        required=True,
        help="a name for this load; repeating it changes nothing",
    )
    options.add_argument(
        "--new-orders", help="orders that no earlier load has seen, as Parquet"
    )

    options = add_command("erase", commands.erase_accounts)
    options.add_argument(
        "--change-log",
        required=True,
        help="the bronze table that tells which accounts are closed",
    )
    options.add_argument(
        "--remove-from",
        nargs="+",
        default=[],
        help="bronze tables that lose those accounts' rows",
    )
    options.add_argument(
        "--detach-in",
        nargs="+",
        default=[],
        help="bronze tables that keep them without the id",
    )

    options = add_command("compact", commands.compact_table)
    options.add_argument("layer", help="such as bronze or silver")
    options.add_argument("table")
    options.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim at",
    )

    options = add_command("stream", commands.run_stream)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="replay as of this date; default: run live",
    )
    options.add_argument(
        "--inbox",
        required=True,
        help="the folder into which Parquet files are delivered",
    )
    options.add_argument(
        "--contact-inbox", help="the folder of campaign documents, for conversions"
    )
    options.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes"; default: run once',
    )

    options = add_command("query", commands.run_query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    options.add_argument(
        "--extracts",
        help="a folder with one <table>.parquet per table; default: the landing zone",
    )
    options.add_argument(
        "--as-of", type=date.fromisoformat, help="default: today in UTC"
    )
    options.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    options.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _add_common_options(options: ArgumentParser) -> None:
    options.add_argument("--env", choices=config.ENVIRONMENTS, default="dev")
    options.add_argument(
        "--prefix",
        default=config.DEFAULT_PREFIX,
        help="databases are named <prefix>_<layer>_<env>",
    )
    options.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    options.add_argument(
        "--log-level",
        choices=("INFO", "WARNING"),
        default="INFO",
        help="INFO shows row previews",
    )


def _add_date_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today(),
        help="default: today in UTC",
    )


def _add_shrink_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--max-shrink",
        type=float,
        help="fail and keep the earlier tables if one loses this share",
    )


def _add_source_options(options: ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url",
        help=f"credentials are read from {' and '.join(CREDENTIAL_VARIABLES.values())}",
    )
    source_group.add_argument(
        "--extracts",
        help="a folder with source_catalog.parquet and a raw_<table>.parquet per table",
    )
    options.add_argument(
        "--jdbc-property",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    options.add_argument("--databases", nargs="+", default=config.SOURCE_DATABASES)
    options.add_argument(
        "--catalog-table",
        default=JdbcSource.catalog_table,
        help="the source's list of its tables",
    )
    options.add_argument(
        "--ranges", type=int, default=JdbcSource.ranges, help="connections per table"
    )
    options.add_argument(
        "--split",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=COLUMN",
    )
    options.add_argument(
        "--count-tolerance",
        type=float,
        default=0.0,
        help="the share by which counts may differ",
    )


def _add_collection_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--collection",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a scan of a document collection; may be repeated",
    )
    options.add_argument(
        "--collection-format", choices=COLLECTION_FORMATS, default="parquet"
    )
    options.add_argument(
        "--export",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a collection in its store's type-tagged export format; may be repeated",
    )
    options.add_argument(
        "--on-conflict",
        choices=CONFLICT_RULES,
        default="string",
        help="how mixed attributes land",
    )


def _add_job_options(options: ArgumentParser) -> None:
    for name in (
        "--job-name",
        "--input-database",
        "--output-database",
        "--target-path",
    ):
        options.add_argument(name, help="default: that of the environment")
    options.add_argument(
        "--atomic",
        action="store_true",
        help="keep the earlier tables readable until all are written",
    )
