"""CLI subcommand handlers. Each handler's docstring is used as its command's help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlake import schemas
from custlake.changes import customer_merge, erasure, order_merge
from custlake.changes.late_orders import LateOrderBuffer
from custlake.changes.profile import publish_merged_profile
from custlake.config import DOCUMENT_FOLDER, RELATIONAL_FOLDER, Environment, JobConfig
from custlake.functions.dates import today
from custlake.plans import gold, guard, ingest, silver
from custlake.plans.crawl import crawl
from custlake.plans.refresh import refresh
from custlake.quality.reconciliation import reconcile_layers
from custlake.queries import discover_queries
from custlake.sinks.catalog import read_table
from custlake.sinks.compaction import compact
from custlake.sinks.files import write_files
from custlake.sources.documents import read_collection
from custlake.sources.exports import read_export
from custlake.sources.extracts import Extracts
from custlake.sources.jdbc import JdbcSource, credentials_from_environment
from custlake.sources.relational import RelationalSource
from custlake.streaming import conversions, customers, orders
from custlake.streaming.runner import Inbox


def refresh_environment(spark: SparkSession, args: Namespace) -> None:
    """Ingest all sources, register bronze, and publish silver and gold."""
    refresh(
        spark,
        _build_environment(args),
        _build_source(spark, args),
        _read_collections(spark, args),
        args.as_of,
        args.databases,
        exports={name: read_export(spark, path) for name, path in args.export},
        count_tolerance=args.count_tolerance,
        on_conflict=args.on_conflict,
        max_shrink=args.max_shrink,
    )


def refresh_from_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Refresh bronze, silver and gold from the customer and order extracts, unless either is empty or truncated."""
    sources = {
        "customers": spark.read.parquet(args.customers),
        "orders": spark.read.parquet(args.orders),
    }
    try:
        guard.refresh_if_complete(
            spark, sources, _build_environment(args), args.as_of, args.min_share
        )
    except guard.RefreshRejectedError as exc:
        raise SystemExit(str(exc)) from exc


def ingest_databases(spark: SparkSession, args: Namespace) -> None:
    """Ingest every table in the source databases as Parquet."""
    source = _build_source(spark, args)
    landing_zone = _build_environment(args).bronze
    ingest.ingest_databases(
        spark,
        source,
        landing_zone,
        args.databases,
        table_types=args.table_types,
        count_tolerance=args.count_tolerance,
    )


def ingest_collections(spark: SparkSession, args: Namespace) -> None:
    """Ingest document collections as Parquet, with one column per attribute."""
    if not (args.collection or args.export):
        raise SystemExit("name at least one --collection or --export")
    landing_zone = _build_environment(args).bronze
    ingest.ingest_collections(
        spark,
        _read_collections(spark, args),
        landing_zone,
        on_conflict=args.on_conflict,
    )
    for name, path in args.export:
        ingest.ingest_export(read_export(spark, path), name, landing_zone)


def crawl_folders(spark: SparkSession, args: Namespace) -> None:
    """Register the landing zone folders as bronze tables."""
    bronze = _build_environment(args).bronze
    landing_folders = [bronze.folder(RELATIONAL_FOLDER), bronze.folder(DOCUMENT_FOLDER)]
    crawl(spark, args.folders or landing_folders, bronze)


def publish_silver(spark: SparkSession, args: Namespace) -> None:
    """Publish the cleaned customers and the valid orders."""
    silver.run_silver(
        spark,
        _build_job_config(Environment.silver_job, args),
        email_policy=args.email_policy,
    )


def publish_gold(spark: SparkSession, args: Namespace) -> None:
    """Publish the order fact and the customer profile."""
    gold.run_gold(spark, _build_job_config(Environment.gold_job, args))


def verify_layers(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the published silver and gold orders against bronze by month, and fail on any mismatch."""
    mismatches = (
        reconcile_layers(spark, _build_environment(args), args.as_of)
        .filter("NOT agrees")
        .drop("agrees")
        .collect()
    )
    if mismatches:
        raise SystemExit(
            "\n".join(["these months do not add up:", *map(str, mismatches)])
        )


def publish_order_months(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the recent monthly partitions of the silver orders."""
    layer = _build_environment(args).silver
    accepted_customers = read_table(spark, layer.table("customers"))
    valid_orders = silver.validate_orders(
        _read_bronze(spark, args, "orders", schemas.ORDERS),
        accepted_customers,
        args.as_of,
    )
    silver.publish_order_months(valid_orders, layer, "monthly_orders", args.since)


def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge a full customer extract into the stored table, writing only changed rows."""
    table = customer_merge.get_customer_table(spark, _build_environment(args).silver)
    merge_fn = (
        customer_merge.merge_extract if table.exists else customer_merge.start_customers
    )
    merge_fn(table, _read_parquet(spark, args.extract, schemas.CUSTOMERS), args.as_of)


def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply new batches from the order change log and update the customer totals."""
    env = _build_environment(args)
    orders_table = order_merge.get_order_table(spark, env.bronze)
    order_merge.initialize_orders(
        orders_table, _read_bronze(spark, args, "orders", schemas.ORDERS)
    )
    order_merge.merge_updates(
        orders_table, _read_parquet(spark, args.updates, schemas.ORDER_UPDATES)
    )
    order_merge.update_totals(
        order_merge.get_totals_table(spark, env.gold), orders_table, args.as_of
    )


def publish_profile(spark: SparkSession, args: Namespace) -> None:
    """Publish the customer profile from the merged customers and stored totals, without scanning orders."""
    publish_merged_profile(spark, _build_environment(args))


def gate_orders(spark: SparkSession, args: Namespace) -> None:
    """Accept orders from known customers, buffer unmatched orders, and release them once their customer arrives."""
    new_orders = None
    if args.new_orders:
        new_orders = silver.countable_orders(
            _read_parquet(spark, args.new_orders, schemas.ORDERS), args.as_of
        )
    order_buffer = LateOrderBuffer(spark, _build_environment(args).silver)
    order_buffer.load(
        args.load, _read_bronze(spark, args, "customers", schemas.CUSTOMERS), new_orders
    )


def erase_accounts(spark: SparkSession, args: Namespace) -> None:
    """Erase closed accounts from bronze tables."""
    bronze = _build_environment(args).bronze
    erasure.erase_accounts(
        spark,
        bronze,
        change_log=args.change_log,
        remove_from=args.remove_from,
        detach_in=args.detach_in,
    )


def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a table's partitions while keeping the table readable."""
    compact(
        spark, _build_environment(args).layer(args.layer), args.table, args.target_bytes
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files into a table, resuming from the last checkpoint."""
    env = _build_environment(args)
    inbox = Inbox(args.inbox)
    timing_args = (args.as_of, args.every)
    match args.name:
        case "customers":
            job = customers.clean_arriving_customers(
                spark, inbox, env.silver, args.every
            )
        case "change-log":
            job = customers.follow_change_log(spark, inbox, env.silver, args.every)
        case "order-fact":
            job = orders.enrich_arriving_orders(spark, inbox, env, *timing_args)
        case "daily-revenue":
            job = orders.track_daily_revenue(spark, inbox, env.gold, *timing_args)
        case "customer-totals":
            job = orders.track_customer_totals(spark, inbox, env.gold, *timing_args)
        case "spells":
            job = orders.track_activity_spells(spark, inbox, env.gold, *timing_args)
        case "conversions" if args.contact_inbox:
            job = conversions.track_conversions(
                spark, Inbox(args.contact_inbox), inbox, env.gold, *timing_args
            )
        case _:
            raise SystemExit("conversions needs --contact-inbox")
    job.query.awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query. With --root, it reads that environment's landing zone and publishes its tables there."""
    query = discover_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if not (args.extracts or args.root):
        raise SystemExit("give --extracts or --root")
    if args.as_of and "as_of" not in parameters:
        raise SystemExit(f"{args.name} does not take --as-of")
    if args.extracts and args.root and "env" not in parameters:
        raise SystemExit(f"{args.name} publishes nothing under --root")

    env = _build_environment(args) if args.root else None
    available_kwargs = {"as_of": args.as_of or today(), "env": env}
    query_kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    result = query(spark, args.extracts or env.bronze.path, **query_kwargs)
    if args.output:
        write_files(result, args.output, file_format=args.format, mode="error")
    else:
        result.show(truncate=40)


def _build_environment(args: Namespace) -> Environment:
    return Environment(args.env, args.root, args.prefix)


def _build_source(spark: SparkSession, args: Namespace) -> RelationalSource:
    if args.extracts:
        return Extracts(spark, args.extracts)
    return JdbcSource(
        spark,
        args.jdbc_url,
        properties={**dict(args.jdbc_property), **credentials_from_environment()},
        ranges=args.ranges,
        split_columns=dict(args.split),
        catalog_table=args.catalog_table,
    )


def _read_collections(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return {
        name: read_collection(spark, path, args.collection_format)
        for name, path in args.collection
    }


def _build_job_config(
    config_factory: Callable[[Environment, date], JobConfig], args: Namespace
) -> JobConfig:
    """Build a job config from the environment defaults and any command-line overrides."""
    if not (args.root or args.target_path):
        raise SystemExit("give --root or --target-path")
    defaults = config_factory(
        Environment(args.env, args.root or args.target_path, args.prefix), args.as_of
    )
    overrides = {
        name: getattr(args, name)
        for name in vars(defaults)
        if getattr(args, name) is not None
    }
    return replace(defaults, **overrides)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return schemas.conform_to_schema(spark.read.parquet(path), schema, path)


def _read_bronze(
    spark: SparkSession, args: Namespace, name: str, schema: StructType
) -> DataFrame:
    return read_table(spark, _build_environment(args).bronze.table(name), schema)
