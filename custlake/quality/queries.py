"""Data quality checks that run on a directory of extracts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from custlake.config import Environment
from custlake.operators.stacking import union_by_name
from custlake.plans.refresh import publish_layers
from custlake.quality import audits, reconciliation, rejects
from custlake.quality.figures import with_labels
from custlake.sources.extracts import AS_OF, Extracts
from custlake.workspace import create_scratch_environment

# The first date with four weeks of order history.
MONITORING_START_DATE = date(2021, 8, 1)


def customer_rejects(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Quarantine customer rows that fail silver validation, with a rejection reason for each."""
    env = env or create_scratch_environment(spark)
    return rejects.quarantine_customers(
        Extracts(spark, data_dir).customers, env.quarantine
    ).read()


def order_rejects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Quarantine order rows that fail silver validation, with all of their rejection reasons."""
    env = env or create_scratch_environment(spark)
    extracts = Extracts(spark, data_dir)
    return rejects.quarantine_orders(
        extracts.orders, extracts.customers, as_of, env.quarantine
    ).read()


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw country spelling is standardised and which are missing from the synonym list."""
    return audits.audit_country_spellings(Extracts(spark, data_dir).customers)


def bronze_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values, skew and lengths for every customer and order column."""
    extracts = Extracts(spark, data_dir)
    table_names = ("raw_customers", "raw_orders")
    return union_by_name(
        with_labels(audits.profile_columns(extracts.read(name)), table_name=name)
        for name in table_names
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and order IDs, distinguishing exact duplicates from conflicting records."""
    extracts = Extracts(spark, data_dir)
    table_keys = {"raw_customers": "customer_id", "raw_orders": "order_id"}
    return union_by_name(
        with_labels(
            audits.find_duplicate_keys(extracts.read(name), key), table_name=name
        )
        for name, key in table_keys.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs referenced by orders, tickets or campaigns but missing from the customer extract."""
    extracts = Extracts(spark, data_dir)
    referencing_dfs = {
        "order_rows": extracts.orders,
        "ticket_rows": extracts.support_docs,
        "contact_rows": extracts.campaign_docs,
    }
    return audits.find_orphan_customer_ids(
        extracts.customers, extracts.prior_customers, referencing_dfs
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect spikes and gaps in daily raw order counts, up to the last complete day."""
    return audits.detect_volume_anomalies(
        Extracts(spark, data_dir).orders, MONITORING_START_DATE, as_of - timedelta(1)
    )


def join_fanout_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how much join fan-out from duplicate silver customer IDs inflates order counts and revenue."""
    extracts = Extracts(spark, data_dir)
    return reconciliation.compute_customer_fanout(
        extracts.customers, extracts.orders, as_of
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile monthly order row counts and amounts across bronze, silver and gold."""
    extracts = Extracts(spark, data_dir)
    return reconciliation.build_monthly_ledger(
        extracts.customers, extracts.orders, as_of
    )


def published_layer_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish silver and gold, then validate their monthly totals against the expected values from bronze."""
    extracts = Extracts(spark, data_dir)
    env = create_scratch_environment(spark)
    extracts.register(env.bronze, customers="raw_customers", orders="raw_orders")
    publish_layers(spark, env, as_of)
    return reconciliation.reconcile_layers(spark, env, as_of)


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose line items do not sum to the order total, or whose header is missing or ambiguous."""
    extracts = Extracts(spark, data_dir)
    return reconciliation.find_unbalanced_orders(extracts.orders, extracts.order_lines)
