"""Streaming jobs that maintain tables derived from orders.

With an ``as_of`` date, the jobs include the same orders as a batch run for that date. Without one they run in live
mode, where an order is included unless its timestamp is later than the processing time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, date_add, lit, when

from custlake import schemas
from custlake.config import Environment, Layer
from custlake.functions import money
from custlake.functions.dates import AsOf, calendar_days_between, day_of
from custlake.functions.segments import ACTIVE_DAYS
from custlake.operators.pruning import build_range_filter
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.plans import gold, silver
from custlake.quality.rejects import get_rejected_orders
from custlake.sinks.catalog import read_table
from custlake.sinks.incremental import IncrementalTable
from custlake.streaming.runner import Inbox, StreamJob, order_time_cutoff, start
from custlake.workspace import materialize


def enrich_arriving_orders(
    spark: SparkSession,
    inbox: Inbox,
    env: Environment,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Append valid orders to the gold table ``live_order_fact`` and quarantine the rest in ``live_orders``.

    Each batch is validated against the currently published silver customers. The scan is filtered to the customers
    in the batch, so a small batch does not shuffle the customer table. Silver does not distinguish unknown customers
    from rejected ones, so orders from both get the rejection reason ``customer_not_in_silver``.
    """
    fact_table = IncrementalTable(spark, env.gold, "live_order_fact")
    quarantine_table = IncrementalTable(spark, env.quarantine, "live_orders")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers = read_table(spark, env.silver.table("customers"))
        cutoff = col("horizon")
        customer_ids = batch_df.select("customer_id").distinct()
        matched_customers = materialize(
            lookup_join(customers, customer_ids, "customer_id", "left_semi"), "buyers"
        )
        accepted_customers = matched_customers.select(
            "customer_id", lit(True).alias("accepted")
        ).distinct()
        quarantine_table.apply(
            batch_id,
            get_rejected_orders(
                batch_df, accepted_customers, cutoff, unlisted="customer_not_in_silver"
            ),
        )
        fact_table.apply(
            batch_id,
            gold.build_order_fact_from_bronze(batch_df, matched_customers, cutoff),
        )

    return start(
        inbox.stream(spark, schemas.ORDERS).withColumn(
            "horizon", order_time_cutoff(as_of)
        ),
        fact_table,
        write_batch,
        every,
    )


def track_daily_revenue(
    spark: SparkSession,
    inbox: Inbox,
    layer: Layer,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Incrementally aggregate new purchases into the ``daily_revenue`` table, writing only the days that change."""
    table = IncrementalTable(spark, layer, "daily_revenue", key="order_day")
    processed_purchases = IncrementalTable(
        spark, layer, "daily_revenue_purchases", sorted_by="order_day"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = _record_new_purchases(
            processed_purchases, batch_df, batch_id
        ).select(
            "order_day",
            lit(1).alias("order_count"),
            col("total_amount").alias("revenue"),
            col("total_amount").alias("max_amount"),
            lit(True).alias("changed"),
        )
        daily_totals = (
            union_by_name([increments, table.read()] if table.exists else [increments])
            .groupBy("order_day")
            .agg(
                F.sum("order_count").alias("order_count"),
                money.total("revenue").alias("revenue"),
                F.max("max_amount").alias("max_amount"),
                bool_or("changed").alias("changed"),
            )
        )
        table.apply(batch_id, daily_totals.filter("changed").drop("changed"))

    return start(
        read_countable_order_stream(spark, inbox, as_of), table, write_batch, every
    )


def track_customer_totals(
    spark: SparkSession,
    inbox: Inbox,
    layer: Layer,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Upsert the totals, recency and segment of each batch's customers into the ``live_customer_totals`` table.

    In live mode, recency is as of a row's last update; refresh it with
    :func:`custlake.plans.gold.with_activity_metrics`.
    """
    table = IncrementalTable(spark, layer, "live_customer_totals", key="customer_id")
    totals = gold.with_activity_metrics(
        gold.aggregate_order_totals(read_countable_order_stream(spark, inbox, as_of)),
        order_time_cutoff(as_of),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, batch_df)

    return start(
        totals.select("customer_id", *gold.ACTIVITY_COLUMNS), table, write_batch, every
    )


def track_activity_spells(
    spark: SparkSession,
    inbox: Inbox,
    layer: Layer,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Maintain each customer's spells (periods of continuous purchase activity) in the ``activity_spells`` table.

    Each batch merges its new purchases with the stored spells of the same customers and replaces those spells. This
    removes any stale spell that a late-arriving purchase has extended or merged with another.
    """
    table = IncrementalTable(spark, layer, "activity_spells", key="customer_id")
    processed_purchases = IncrementalTable(
        spark, layer, "activity_spell_purchases", sorted_by="order_day"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_purchases = _record_new_purchases(processed_purchases, batch_df, batch_id)
        customer_ids = new_purchases.select("customer_id").distinct()
        existing_spells = (
            [table.read().join(customer_ids, "customer_id", "left_semi")]
            if table.exists
            else []
        )
        table.apply(
            batch_id,
            merge_spells(
                union_by_name([build_daily_spells(new_purchases), *existing_spells]),
                order_time_cutoff(as_of),
            ),
        )

    return start(
        read_countable_order_stream(spark, inbox, as_of), table, write_batch, every
    )


def read_countable_order_stream(
    spark: SparkSession, inbox: Inbox, as_of: date | None
) -> DataFrame:
    """Read the stream of countable orders without the status column. Duplicates are not removed."""
    orders = inbox.stream(spark, schemas.ORDERS)
    return silver.countable_orders(orders, order_time_cutoff(as_of)).select(
        *silver.PURCHASE_COLUMNS
    )


def build_daily_spells(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into one spell per customer and day."""
    return (
        purchases.groupBy("customer_id", day_of("order_date").alias("day"))
        .agg(
            F.min("order_date").alias("started_at"),
            F.max("order_date").alias("last_order_date"),
            count("*").alias("order_count"),
            money.total("total_amount").alias("spend"),
        )
        .drop("day")
    )


def merge_spells(spells: DataFrame, as_of: AsOf) -> DataFrame:
    """Merge spells that overlap or are at most 90 days apart. The date range bounds each window partition's size."""
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    previous_end = F.max("last_order_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    churned_on = date_add(day_of("last_order_date"), ACTIVE_DAYS + 1)
    return (
        spells.withColumn(
            "after_pause",
            calendar_days_between(previous_end, col("started_at")) > ACTIVE_DAYS,
        )
        .withColumn("spell_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
            money.total("spend").alias("spend"),
        )
        .drop("spell_no")
        .withColumn("churned_on", when(churned_on <= as_of, churned_on))
    )


def _record_new_purchases(
    processed_purchases: IncrementalTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate a batch against ``processed_purchases``, append the new purchases to it and return them.

    Purchases must be retained indefinitely, and Parquet takes a fraction of the space and time of a state store.
    They are sorted by day, so a batch reads only the pages for its own days, which are few enough to collect.
    """
    new_purchases = batch_df.distinct().withColumn("order_day", day_of("order_date"))
    if processed_purchases.exists and not processed_purchases.has(batch_id):
        batch_days = [
            day for (day,) in batch_df.select(day_of("order_date")).distinct().collect()
        ]
        existing_purchases = processed_purchases.read().filter(
            build_range_filter("order_day", batch_days)
        )
        new_purchases = new_purchases.join(
            existing_purchases, list(silver.PURCHASE_COLUMNS), "left_anti"
        )
    processed_purchases.apply(batch_id, new_purchases)
    return processed_purchases.changes(batch_id)
