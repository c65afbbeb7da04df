"""Change data capture (CDC) jobs that run on a directory of extracts and change logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from custlake.changes import customer_merge, erasure, history, order_merge
from custlake.changes.late_orders import LateOrderBuffer
from custlake.changes.profile import publish_merged_profile
from custlake.config import Environment
from custlake.operators.stacking import union_by_name
from custlake.plans import silver
from custlake.quality.figures import with_labels
from custlake.schemas import ORDER_COLUMNS
from custlake.session import run_concurrently
from custlake.sinks.incremental import IncrementalTable
from custlake.sinks.tables import publish, publish_and_read
from custlake.sources.extracts import AS_OF, PRIOR_AS_OF, Extracts
from custlake.workspace import create_scratch_environment

# The end of the month that the order change log covers.
UPDATES_AS_OF = date(2025, 7, 31)


def customer_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that differ between the prior and current extracts, including changes the hash misses."""
    data = Extracts(spark, data_dir)
    return customer_merge.find_changed_ids(
        *map(silver.cleaned_customers, (data.prior_customers, data.customers))
    )


def merge_customer_extract(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    prior_as_of: date = PRIOR_AS_OF,
) -> DataFrame:
    """Publish the prior extract, merge the current one into it, and return the table."""
    return _build_merged_customers(
        spark,
        Extracts(spark, data_dir),
        create_scratch_environment(spark),
        prior_as_of,
        as_of,
    ).read()


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order extract, apply the change log batch by batch, and return the table."""
    data = Extracts(spark, data_dir)
    orders_table = order_merge.get_order_table(
        spark, create_scratch_environment(spark).bronze
    )
    order_merge.initialize_orders(orders_table, data.orders)
    order_merge.merge_updates(orders_table, data.order_updates)
    return orders_table.read().select(*ORDER_COLUMNS)


def incremental_customer_totals(
    spark: SparkSession, data_dir: str, as_of: date = UPDATES_AS_OF
) -> DataFrame:
    """Incrementally update customer totals from the order change log and return the totals changed by each batch."""
    totals_table = _build_incremental_totals(
        spark, Extracts(spark, data_dir), create_scratch_environment(spark), as_of
    )
    return order_merge.get_changed_totals_per_batch(totals_table)


def incremental_customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = UPDATES_AS_OF
) -> DataFrame:
    """Merge the customer extracts and the order change log, and publish the profile without a full refresh."""
    data = Extracts(spark, data_dir)
    env = create_scratch_environment(spark)
    _build_merged_customers(spark, data, env, PRIOR_AS_OF, AS_OF)
    _build_incremental_totals(spark, data, env, as_of)
    return publish_merged_profile(spark, env).read()


def customer_history(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer dimension, with validity periods."""
    env = env or create_scratch_environment(spark)
    versions = history.build_customer_scd2(Extracts(spark, data_dir).customer_revisions)
    return publish_and_read(versions, env.silver, "customer_history")


def orders_point_in_time(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Join each purchase to the customer version that was valid at order time."""
    data = Extracts(spark, data_dir)
    return history.join_purchases_to_versions(
        data.orders, data.customer_revisions, as_of
    )


def late_customer_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return orders with no accepted customer in the prior extract, flagging those the current extract releases."""
    data = Extracts(spark, data_dir)
    order_buffer = LateOrderBuffer(spark, create_scratch_environment(spark).silver)
    order_buffer.load(
        "prior", data.prior_customers, silver.countable_orders(data.orders, as_of)
    )
    order_buffer.load("current", data.customers)
    outcomes = (
        (order_buffer.accepted.changes("current"), True),
        (order_buffer.held.read(), False),
    )
    return union_by_name(
        df.select(*ORDER_COLUMNS, lit(is_released).alias("released"))
        for df, is_released in outcomes
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables containing customer data to bronze, erase closed accounts, and return per-table metrics."""
    data = Extracts(spark, data_dir)
    bronze = create_scratch_environment(spark).bronze
    change_log = "customer_revisions"
    financial_tables = ["raw_orders"]
    pii_tables = ["raw_customers", "prior_customers", "support_docs", "campaign_docs"]
    run_concurrently(
        spark,
        lambda name: publish(data.read(name), bronze, name),
        [*financial_tables, *pii_tables, change_log],
    )

    def compute_metrics(result: erasure.ErasureResult) -> DataFrame:
        metrics = spark.table(bronze.table(result.table)).agg(
            lit(result.rows_before).cast("long").alias("rows_before"),
            lit(result.rows_affected).cast("long").alias("rows_affected"),
            count("*").alias("rows_after"),
            count_distinct("customer_id").alias("customer_ids_after"),
        )
        return with_labels(metrics, table_name=result.table)

    results = erasure.erase_accounts(
        spark,
        bronze,
        change_log=change_log,
        remove_from=pii_tables,
        detach_in=financial_tables,
    )
    return union_by_name(map(compute_metrics, results))


def _build_merged_customers(
    spark: SparkSession,
    data: Extracts,
    env: Environment,
    prior_as_of: date,
    as_of: date,
) -> IncrementalTable:
    table = customer_merge.get_customer_table(spark, env.silver)
    customer_merge.start_customers(table, data.prior_customers, prior_as_of)
    customer_merge.merge_extract(table, data.customers, as_of)
    return table


def _build_incremental_totals(
    spark: SparkSession, data: Extracts, env: Environment, as_of: date
) -> IncrementalTable:
    orders_table = order_merge.get_order_table(spark, env.bronze)
    totals_table = order_merge.get_totals_table(spark, env.gold)
    order_merge.initialize_orders(orders_table, data.orders)
    order_merge.merge_updates(orders_table, data.order_updates)
    order_merge.update_totals(totals_table, orders_table, as_of)
    return totals_table
