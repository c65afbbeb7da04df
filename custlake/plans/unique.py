"""Customers, orders and profiles deduplicated to one row per id.

The silver tables keep every distinct record of a customer id, so that customer's orders fan out in each join.
Reports that must reconcile with the accounts use these deduplicated datasets instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, isnull, struct

from custlake.functions.keys import record_hash, surrogate_key
from custlake.functions.text import full_name, null_if_empty
from custlake.operators.ranking import first_per_key
from custlake.plans import gold, silver
from custlake.schemas import CUSTOMER_DETAIL_COLUMNS


def get_most_complete_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Return the most complete silver record per id, without merging fields, and the count of candidate ``records``.

    Ties are broken column by column in ascending order with nulls last, so the result is independent of input order.
    """
    missing_count = sum(
        isnull(null_if_empty(name)).cast("int") for name in CUSTOMER_DETAIL_COLUMNS
    )
    tie_breakers = [
        sort_key
        for name in CUSTOMER_DETAIL_COLUMNS
        for sort_key in (isnull(name), col(name))
    ]
    return (
        silver.cleaned_customers(raw_customers)
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min(struct(missing_count, *tie_breakers)).alias("best"),
            count("*").alias("records"),
        )
        .select(
            "customer_id",
            *[f"best.{name}" for name in CUSTOMER_DETAIL_COLUMNS],
            "records",
        )
        .select(
            *silver.RECORD_COLUMNS,
            surrogate_key().alias("customer_sk"),
            record_hash().alias("record_hash"),
            "records",
        )
    )


def get_latest_valid_orders(
    raw_orders: DataFrame, raw_customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest valid row for each order id."""
    valid_orders = silver.validate_orders(
        raw_orders,
        silver.get_accepted_customer_ids(raw_customers),
        as_of,
        multiply=False,
    )
    sort_order = [
        desc("order_date"),
        desc("total_amount"),
        asc("customer_id"),
        asc_nulls_last("status"),
    ]
    return first_per_key(valid_orders, ["order_id"], sort_order)


def build_deduplicated_profile(
    raw_customers: DataFrame, raw_orders: DataFrame, as_of: date
) -> DataFrame:
    """Build the customer profile with one row per customer id and every order counted once."""
    totals = gold.aggregate_order_totals(
        get_latest_valid_orders(raw_orders, raw_customers, as_of)
    )
    profile = gold.with_activity_metrics(
        get_most_complete_customer_records(raw_customers).join(
            totals, "customer_id", "left"
        ),
        as_of,
    )
    return profile.select(
        "customer_id",
        "customer_sk",
        full_name().alias("full_name"),
        *gold.CONTACT_DETAIL_COLUMNS,
        *gold.ACTIVITY_COLUMNS,
    )
