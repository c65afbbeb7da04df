"""Streaming jobs that maintain customer tables from extracts and change data capture (CDC) logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from custlake import schemas
from custlake.changes.history import is_delete
from custlake.config import Layer
from custlake.plans import silver
from custlake.sinks.incremental import TOMBSTONE_COLUMN, IncrementalTable
from custlake.streaming.runner import Inbox, StreamJob, deduplicate_stream, start


def clean_arriving_customers(
    spark: SparkSession, inbox: Inbox, layer: Layer, every: str | None = None
) -> StreamJob:
    """Clean incoming records, deduplicate them across batches and append them to the ``customer_records`` table."""
    table = IncrementalTable(spark, layer, "customer_records")
    records = deduplicate_stream(
        silver.cleaned_customers(inbox.stream(spark, schemas.CUSTOMERS))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, silver.with_audit_columns(batch_df, at=col("arrived_at")))

    return start(records, table, write_batch, every)


def follow_change_log(
    spark: SparkSession, inbox: Inbox, layer: Layer, every: str | None = None
) -> StreamJob:
    """Maintain the latest change log entry for each open account in the ``current_customers`` table.

    Deletes stay in the streaming state as tombstones, so an older entry that arrives late cannot restore the customer.
    """
    table = IncrementalTable(spark, layer, "current_customers", key="customer_id")
    entry = struct(
        "changed_at",
        "revision_id",
        is_delete().alias(TOMBSTONE_COLUMN),
        *schemas.CUSTOMER_DETAIL_COLUMNS,
    )
    latest_revisions = (
        inbox.stream(spark, schemas.CUSTOMER_REVISIONS)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.max(entry).alias("entry"))
        .select("customer_id", "entry.*")
        .select(
            "customer_id",
            "revision_id",
            "changed_at",
            *schemas.CUSTOMER_DETAIL_COLUMNS,
            TOMBSTONE_COLUMN,
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, batch_df, removed=col(TOMBSTONE_COLUMN))

    return start(latest_revisions, table, write_batch, every)
