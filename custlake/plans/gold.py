"""Gold layer: the order fact and customer profile tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from custlake.config import JobConfig
from custlake.functions import money
from custlake.functions.dates import AsOf, calendar_days_between
from custlake.functions.keys import surrogate_key
from custlake.functions.segments import recency_segment
from custlake.functions.text import full_name
from custlake.operators.skew import collect_hot_keys, declare_hot_keys, lookup_join
from custlake.plans.silver import (
    count_records_per_customer,
    run_timestamp,
    validate_orders,
)
from custlake.session import run_concurrently
from custlake.sinks.catalog import read_table
from custlake.sinks.files import WriteCallback, WriteResult, log_preview
from custlake.sinks.release import Release, require_one_release

log = logging.getLogger(__name__)

FACT_CUSTOMER_COLUMNS = ("customer_sk", "first_name", "last_name", "email", "country")
CONTACT_DETAIL_COLUMNS = ("email", "phone", "city", "state", "zip_code", "country")
ORDER_TOTAL_COLUMNS = (
    "total_orders",
    "total_spend",
    "first_order_date",
    "last_order_date",
)
ACTIVITY_COLUMNS = (
    "total_orders",
    "total_spend",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "customer_segment",
)


def _drop_derivable_surrogate_keys(customers: DataFrame) -> DataFrame:
    """Null out surrogate keys that can be derived from the customer id, as hex hashes compress poorly in a shuffle.

    All other keys, including nulls, are preserved in a struct.
    """
    is_derivable = col("customer_sk").cast("string").eqNullSafe(surrogate_key())
    return customers.withColumn(
        "customer_sk", when(~is_derivable, struct("customer_sk"))
    )


def _restore_surrogate_keys(df: DataFrame) -> DataFrame:
    """Restore the keys removed by :func:`_drop_derivable_surrogate_keys`."""
    preserved_key = col("customer_sk")
    derived_key = surrogate_key().cast(df.schema["customer_sk"].dataType[0].dataType)
    return df.withColumn(
        "customer_sk",
        when(preserved_key.isNull(), derived_key).otherwise(
            preserved_key["customer_sk"]
        ),
    )


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    *,
    at: datetime | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each silver order to every record of its customer, adding the surrogate key, name, email and country.

    If ``orders`` is not itself a stored table, pass the stored table it derives from as ``keys_like``.
    """
    customer_details = _drop_derivable_surrogate_keys(
        customers.select("customer_id", *FACT_CUSTOMER_COLUMNS)
    )
    enriched = _restore_surrogate_keys(
        lookup_join(orders, customer_details, "customer_id", keys_like=keys_like)
    )
    ingestion_date = run_timestamp(at).alias("ingestion_date")
    return enriched.select(
        "order_id",
        "customer_id",
        *FACT_CUSTOMER_COLUMNS,
        "order_date",
        "status",
        "total_amount",
        ingestion_date,
    )


def aggregate_order_totals(orders: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate order count, total spend, and first and last order dates per customer."""
    return orders.groupBy("customer_id", *extra_group_columns).agg(
        count("order_id").alias("total_orders"),
        money.total("total_amount").alias("total_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def with_activity_metrics(totals: DataFrame, as_of: AsOf) -> DataFrame:
    """Derive ``ACTIVITY_COLUMNS`` from order totals, which are null for customers without orders."""
    days_since_last_order = calendar_days_between("last_order_date", as_of)
    return totals.withColumns(
        {
            "total_orders": zeroifnull("total_orders"),
            "total_spend": money.cast_total("total_spend"),
            "avg_order_value": money.mean("total_spend", "total_orders"),
            "days_since_last_order": days_since_last_order,
            "customer_segment": recency_segment(days_since_last_order),
        }
    )


def customer_profile(
    customers: DataFrame, totals: DataFrame, as_of: AsOf, *, at: datetime | None = None
) -> DataFrame:
    """Build a profile (contact details, spend, recency, segment) per distinct silver record, ignoring the address.

    ``totals`` is the result of :func:`aggregate_order_totals` on the silver orders. Each profile's totals are scaled
    by the number of records it represents. Aggregating before the join and scaling afterwards avoids shuffling order
    rows, so hot customers cause no skew. Grouping the records reuses the join's partitioning.
    """
    profile_columns = (
        "customer_id",
        "customer_sk",
        "first_name",
        "last_name",
        *CONTACT_DETAIL_COLUMNS,
        "source_system",
    )
    profiles = (
        _drop_derivable_surrogate_keys(customers.select(*profile_columns))
        .join(totals, "customer_id", "left")
        .groupBy(*profile_columns, *ORDER_TOTAL_COLUMNS)
        .agg(count("*").alias("records"))
    )
    return with_activity_metrics(
        _scale_totals_by_record_count(_restore_surrogate_keys(profiles)), as_of
    ).select(
        "customer_id",
        "customer_sk",
        full_name().alias("full_name"),
        *CONTACT_DETAIL_COLUMNS,
        "source_system",
        *ACTIVITY_COLUMNS,
        run_timestamp(at).alias("ingestion_date"),
    )


def build_order_fact_from_bronze(
    raw_orders: DataFrame, customers: DataFrame, as_of: AsOf
) -> DataFrame:
    """Validate bronze orders and build the order fact directly from them."""
    return order_fact(
        validate_orders(raw_orders, customers, as_of), customers, keys_like=raw_orders
    )


def build_profile_from_totals(
    totals: DataFrame, customers: DataFrame, as_of: AsOf
) -> DataFrame:
    """Build the customer profile from the result of :func:`aggregate_order_totals` on countable bronze orders.

    The totals are scaled to match the silver join's fan-out without materialising the duplicate rows.
    """
    return customer_profile(
        customers,
        _scale_totals_by_record_count(
            totals.join(count_records_per_customer(customers), "customer_id")
        ),
        as_of,
    )


def _scale_totals_by_record_count(totals: DataFrame) -> DataFrame:
    """Multiply the order count and spend by the ``records`` column, then drop that column."""
    scaled_orders, scaled_spend = (
        col(name) * col("records") for name in ("total_orders", "total_spend")
    )
    return totals.withColumns(
        {"total_orders": scaled_orders, "total_spend": money.cast_total(scaled_spend)}
    ).drop("records")


def run_gold(
    spark: SparkSession,
    config: JobConfig,
    report: WriteCallback = log_preview,
    *,
    order_rows: int | None = None,
) -> dict[str, WriteResult]:
    """Build and publish the gold tables from silver, writing each table once.

    If ``order_rows`` (the silver order count) is given, the profile is written first and its order counts identify
    the hot keys for the fact join. Otherwise the orders are scanned for a sample and both writes run concurrently.
    """
    log.info(
        "%s: %s to %s as of %s",
        config.job_name,
        config.input_database,
        config.output_database,
        config.as_of,
    )
    input_tables = [config.input_table("customers"), config.input_table("orders")]
    customers, orders = (read_table(spark, table) for table in input_tables)
    require_one_release(spark, input_tables)

    profile = customer_profile(customers, aggregate_order_totals(orders), config.as_of)
    release = Release(
        spark,
        config.output,
        atomic=config.atomic,
        max_shrink=config.max_shrink,
        report=report,
    )
    if order_rows:
        observation = Observation()
        hot_keys = collect_hot_keys(spark, "customer_id", "total_orders", order_rows)
        release.write(
            "customer_profile", profile.observe(observation, hot_keys.alias("hot"))
        )
        declare_hot_keys(orders, "customer_id", observation.get["hot"])
        release.write("order_fact", order_fact(orders, customers))
    else:
        tables = {
            "order_fact": order_fact(orders, customers),
            "customer_profile": profile,
        }
        run_concurrently(spark, lambda name: release.write(name, tables[name]), tables)
    return release.commit()
