"""Silver layer: standardised customers and validated orders."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, isnotnull, lit, trim

from custlake import schemas
from custlake.config import JobConfig, Layer
from custlake.functions.dates import AsOf, midnight, month_of
from custlake.functions.keys import record_hash, surrogate_key
from custlake.functions.text import (
    country_code,
    extract_digits,
    normalize_text,
    is_email,
)
from custlake.operators.repeats import split_duplicate_candidates
from custlake.operators.sizing import fits_broadcast
from custlake.operators.skew import lookup_join
from custlake.schemas import CUSTOMER_DETAIL_COLUMNS, ORDER_COLUMNS
from custlake.sinks.catalog import read_table
from custlake.sinks.files import WriteCallback, WriteResult, log_preview
from custlake.sinks.release import Release
from custlake.sinks.tables import replace_partitions

log = logging.getLogger(__name__)

SOURCE_SYSTEM = "bronze"
RECORD_COLUMNS = ("customer_id", *CUSTOMER_DETAIL_COLUMNS)
PURCHASE_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount")


def run_timestamp(at: datetime | Column | None = None) -> Column:
    """Return the run's audit timestamp: ``at`` if given, otherwise the query start time."""
    return current_timestamp() if at is None else lit(at)


def is_accepted_customer(email_policy: str = "lenient") -> Column:
    """Return whether a raw customer row has a non-null id and an email address that satisfies ``email_policy``."""
    return isnotnull("customer_id") & is_email("email", email_policy)


def clean_customer_details(df: DataFrame) -> DataFrame:
    """Standardise the nine customer detail columns, leaving all other columns unchanged."""
    return df.withColumns(
        {
            **{
                name: trim(name)
                for name in ("first_name", "last_name", "address", "city", "state")
            },
            "email": normalize_text("email"),
            "phone": extract_digits("phone"),
            "zip_code": col("zip_code").cast("string"),
            "country": country_code("country"),
        }
    )


def cleaned_customers(
    raw_customers: DataFrame, email_policy: str = "lenient"
) -> DataFrame:
    """Return the accepted customer rows, cleaned but not deduplicated."""
    return clean_customer_details(
        raw_customers.filter(is_accepted_customer(email_policy)).select(*RECORD_COLUMNS)
    )


def get_accepted_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Return the distinct customer ids accepted into silver. Reads only two columns and skips cleaning."""
    return raw_customers.filter(is_accepted_customer()).select("customer_id").distinct()


def with_audit_columns(
    records: DataFrame, at: datetime | Column | None = None
) -> DataFrame:
    """Add the surrogate key and audit columns to cleaned records to match the silver schema."""
    return records.select(
        *RECORD_COLUMNS,
        surrogate_key().alias("customer_sk"),
        run_timestamp(at).alias("ingestion_date"),
        lit(SOURCE_SYSTEM).alias("source_system"),
        record_hash().alias("record_hash"),
    )


def standardise_customers(
    raw_customers: DataFrame,
    *,
    email_policy: str = "lenient",
    at: datetime | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return one row per distinct cleaned record. An id with conflicting records keeps multiple rows.

    Hashes and audit columns can be derived from the record, so they are added after the deduplication shuffle.
    For a large ``stored`` table, which is cheap to rescan, only rows with duplicate ids go through that shuffle.
    """
    if not stored or fits_broadcast(raw_customers):
        return with_audit_columns(
            cleaned_customers(raw_customers, email_policy).distinct(), at
        )
    unique_records, duplicate_candidates = (
        cleaned_customers(df, email_policy)
        for df in split_duplicate_candidates(raw_customers, "customer_id")
    )
    return with_audit_columns(unique_records.union(duplicate_candidates.distinct()), at)


def count_records_per_customer(customers: DataFrame) -> DataFrame:
    """Count the silver ``records`` per customer id, which is the fan-out factor when orders are joined on that id."""
    return customers.groupBy("customer_id").agg(count("*").alias("records"))


def has_order_keys() -> Column:
    return isnotnull("order_id") & isnotnull("customer_id")


def is_countable_order(as_of: AsOf) -> Column:
    """Return whether an order has non-null ids, a positive amount and a date no later than 00:00 on ``as_of``."""
    return (
        has_order_keys()
        & (col("total_amount") > 0)
        & (col("order_date") <= midnight(as_of))
    )


def filter_orders_with_keys(raw_orders: DataFrame) -> DataFrame:
    """Keep orders with non-null order and customer ids and trim their status. Duplicates are retained."""
    return raw_orders.filter(has_order_keys()).withColumn("status", trim("status"))


def countable_orders(raw_orders: DataFrame, as_of: AsOf) -> DataFrame:
    """Return the cleaned orders that pass all validation rules that need no customer lookup."""
    return filter_orders_with_keys(raw_orders).filter(is_countable_order(as_of))


def get_purchases(raw_orders: DataFrame, as_of: AsOf) -> DataFrame:
    """Return the distinct countable orders, excluding the status column. Most analyses build on these."""
    return countable_orders(raw_orders, as_of).select(*PURCHASE_COLUMNS).distinct()


def validate_orders(
    raw_orders: DataFrame, customers: DataFrame, as_of: AsOf, *, multiply: bool = True
) -> DataFrame:
    """Return the countable orders that belong to the given silver customers.

    By default, each order appears once per matching customer record, as the silver table requires. With
    ``multiply=False``, a semi join filters the orders without fan-out.
    """
    orders = countable_orders(raw_orders, as_of)
    customer_ids = customers.select("customer_id")
    join_type = "inner" if multiply else "left_semi"
    return lookup_join(
        orders, customer_ids, "customer_id", join_type, keys_like=raw_orders
    ).select(*ORDER_COLUMNS)


def run_silver(
    spark: SparkSession,
    config: JobConfig,
    report: WriteCallback = log_preview,
    *,
    email_policy: str = "lenient",
) -> dict[str, WriteResult]:
    """Build and publish the silver tables from bronze, writing each table once.

    Both inputs are checked before anything is written. Customers are written first, so that orders can be validated
    against the stored id column without cleaning the customers again.
    """
    log.info(
        "%s: %s to %s as of %s",
        config.job_name,
        config.input_database,
        config.output_database,
        config.as_of,
    )
    raw_customers = read_table(
        spark, config.input_table("customers"), schemas.CUSTOMERS
    )
    raw_orders = read_table(spark, config.input_table("orders"), schemas.ORDERS)
    release = Release(
        spark,
        config.output,
        atomic=config.atomic,
        max_shrink=config.max_shrink,
        report=report,
    )
    customers = release.write(
        "customers",
        standardise_customers(raw_customers, email_policy=email_policy, stored=True),
    )
    release.write("orders", validate_orders(raw_orders, customers, config.as_of))
    return release.commit()


def publish_order_months(
    orders: DataFrame, layer: Layer, table_name: str, since: date = date.min
) -> WriteResult:
    """Publish silver orders partitioned by month, replacing the month of ``since`` and all later partitions.

    The filter is applied directly to ``order_date`` to allow predicate pushdown to the bronze file scan.
    """
    first_month = since.replace(day=1)
    if first_month > date.min:
        orders = orders.filter(col("order_date") >= midnight(first_month))
    orders_with_month = orders.withColumn("order_month", month_of("order_date"))
    return replace_partitions(
        orders_with_month,
        layer,
        table_name,
        "order_month",
        lambda month: month >= first_month,
    )
