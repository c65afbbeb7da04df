"""Identify and quarantine raw rows that fail silver validation, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    find_in_set,
    isnotnull,
    isnull,
    lit,
    when,
)

from custlake.config import Layer
from custlake.functions.dates import AsOf, midnight
from custlake.functions.text import is_email
from custlake.operators.skew import lookup_join
from custlake.plans import silver
from custlake.schemas import ORDER_COLUMNS
from custlake.sinks.files import WriteResult
from custlake.sinks.tables import publish

UNKNOWN_CUSTOMER = "unknown_customer"


def _customer_rejection_rules() -> dict[str, Column]:
    return {
        "null_customer_id": isnull("customer_id"),
        "null_email": isnull("email"),
        "bad_email": ~is_email("email"),
    }


def _order_rejection_rules(
    as_of: AsOf, unlisted: str = UNKNOWN_CUSTOMER
) -> dict[str, Column]:
    return {
        "null_order_id": isnull("order_id"),
        "null_customer_id": isnull("customer_id"),
        unlisted: isnotnull("customer_id") & isnull("accepted"),
        "rejected_customer": ~col("accepted"),
        "null_amount": isnull("total_amount"),
        "amount_not_positive": col("total_amount") <= 0,
        "null_date": isnull("order_date"),
        "future_date": col("order_date") > midnight(as_of),
    }


def _build_reason_columns(rules: dict[str, Column]) -> list[Column]:
    return [when(condition, reason) for reason, condition in rules.items()]


def get_customer_acceptance(raw_customers: DataFrame) -> DataFrame:
    """Return one row per non-null customer ID, flagged ``accepted`` if any of its rows passes validation."""
    is_accepted = count_if(silver.is_accepted_customer()) > 0
    return (
        raw_customers.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(is_accepted.alias("accepted"))
    )


def get_rejected_customers(raw_customers: DataFrame) -> DataFrame:
    """Return rejected customer rows with their raw values and the first matching ``reason``.

    ``id_survives`` is true if another row with the same customer ID was accepted.
    """
    rejected_df = raw_customers.withColumn(
        "reason", coalesce(*_build_reason_columns(_customer_rejection_rules()))
    ).filter(isnotnull("reason"))
    joined_df = lookup_join(
        rejected_df, get_customer_acceptance(raw_customers), "customer_id", "left"
    )
    return joined_df.select(
        *rejected_df.columns, coalesce("accepted", lit(False)).alias("id_survives")
    )


def get_rejected_orders(
    raw_orders: DataFrame,
    customer_acceptance: DataFrame,
    as_of: AsOf,
    unlisted: str = UNKNOWN_CUSTOMER,
) -> DataFrame:
    """Return rejected order rows with their raw values and all matching ``reasons``.

    ``customer_acceptance`` is the output of :func:`get_customer_acceptance`. ``unlisted`` is the rejection reason for
    orders whose customer is missing from it.
    """
    joined_df = lookup_join(raw_orders, customer_acceptance, "customer_id", "left")
    reasons = concat_ws(
        ",", *_build_reason_columns(_order_rejection_rules(as_of, unlisted))
    )
    return joined_df.select(*ORDER_COLUMNS, reasons.alias("reasons")).filter(
        col("reasons") != ""
    )


def quarantine_customers(raw_customers: DataFrame, quarantine: Layer) -> WriteResult:
    """Publish rejected customer rows to quarantine, reporting counts per reason as write metrics."""
    reason_counts = {
        reason: count_if(col("reason") == reason)
        for reason in _customer_rejection_rules()
    }
    return publish(
        get_rejected_customers(raw_customers),
        quarantine,
        "customers",
        metrics=reason_counts,
    )


def quarantine_orders(
    raw_orders: DataFrame, raw_customers: DataFrame, as_of: AsOf, quarantine: Layer
) -> WriteResult:
    """Publish rejected order rows to quarantine, reporting counts per reason as write metrics."""
    reason_counts = {
        reason: count_if(find_in_set(lit(reason), "reasons") > 0)
        for reason in _order_rejection_rules(as_of)
    }
    rejected_df = get_rejected_orders(
        raw_orders, get_customer_acceptance(raw_customers), as_of
    )
    return publish(rejected_df, quarantine, "orders", metrics=reason_counts)
