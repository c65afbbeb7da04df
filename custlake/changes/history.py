"""SCD Type 2 history and point-in-time joins built from the customer change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct, when

from custlake.functions.keys import record_hash
from custlake.operators.asof import asof_join
from custlake.operators.ranking import first_per_key
from custlake.operators.running import Frame, Running, with_running_aggregates_per_key
from custlake.operators.skew import find_hot_keys
from custlake.plans.silver import (
    PURCHASE_COLUMNS,
    clean_customer_details,
    get_purchases,
)
from custlake.schemas import CUSTOMER_DETAIL_COLUMNS


def is_delete() -> Column:
    return col("change_kind") == "delete"


def build_customer_scd2(revisions: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per version of a customer's cleaned details.

    Timestamp ties are resolved by keeping the highest revision id. No-op updates do not create a new version.
    """
    hot_keys = find_hot_keys("customer_id", revisions)
    dedup_keys = ["customer_id", "changed_at"]
    entries = first_per_key(
        revisions.filter(isnotnull("customer_id")), dedup_keys, [desc("revision_id")]
    )
    states = clean_customer_details(entries).select(
        *dedup_keys,
        when(~is_delete(), struct(*CUSTOMER_DETAIL_COLUMNS)).alias("details"),
    )

    previous = Running(F.max, struct("changed_at", "details"), Frame.BEFORE)
    with_previous = with_running_aggregates_per_key(
        states, "customer_id", ["changed_at"], hot_keys, previous=previous
    )
    changes = with_previous.filter(
        ~col("details").eqNullSafe(col("previous.details"))
    ).drop("previous")

    is_new_version = isnotnull("details")
    versions = with_running_aggregates_per_key(
        changes,
        "customer_id",
        ["changed_at"],
        hot_keys,
        version_no=Running(F.sum, is_new_version.cast("long")),
        valid_to=Running(F.min, col("changed_at"), Frame.AFTER),
    )
    return (
        versions.filter(is_new_version)
        .select("*", "details.*")
        .select(
            "customer_id",
            col("version_no").cast("int"),
            *CUSTOMER_DETAIL_COLUMNS,
            record_hash().alias("record_hash"),
            col("changed_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def join_purchases_to_versions(
    raw_orders: DataFrame, revisions: DataFrame, as_of: date
) -> DataFrame:
    """Join each purchase to the revision id, email, city and state as of its order time (null for a closed account)."""
    detail_cols = ["revision_id", "email", "city", "state"]
    joined = asof_join(
        get_purchases(raw_orders, as_of),
        clean_customer_details(revisions).withColumn("is_open", ~is_delete()),
        "customer_id",
        row_time="order_date",
        event_time="changed_at",
        take=[*detail_cols, "is_open"],
        hot_keys=find_hot_keys("customer_id", raw_orders, revisions),
    )
    return joined.select(
        *PURCHASE_COLUMNS,
        *[when(col("is_open"), col(name)).alias(name) for name in detail_cols],
    )
