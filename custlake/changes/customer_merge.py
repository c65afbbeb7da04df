"""Change detection between full customer extracts, and incremental merges into the stored table."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when

from custlake.config import Layer
from custlake.functions.keys import record_hash, surrogate_key
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.plans.silver import RECORD_COLUMNS, cleaned_customers
from custlake.sinks.files import write_files
from custlake.sinks.incremental import IncrementalTable
from custlake.workspace import discard, allocate_scratch_folder

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Counts of the customer ids affected by a merge."""

    inserted: int
    replaced: int
    deleted: int


def find_changed_ids(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Find the ids whose sets of cleaned records differ, and report whether the record hash detects the change.

    The sets are compared by grouping on the record columns and are never collected.
    """
    combined = union_by_name(
        df.select(*RECORD_COLUMNS, lit(is_prior).alias("is_prior"))
        for df, is_prior in ((prior, True), (current, False))
    )
    records = combined.groupBy(*RECORD_COLUMNS).agg(
        bool_or("is_prior").alias("in_prior"),
        bool_or(~col("is_prior")).alias("in_current"),
    )
    hash_counts = records.groupBy("customer_id", record_hash()).agg(
        count_if("in_prior").alias("prior_records"),
        count_if("in_current").alias("current_records"),
        bool_or(col("in_prior") != col("in_current")).alias("differs"),
    )
    num_prior = col("prior_records")
    num_current = col("current_records")
    change_kind = (
        when(F.sum(num_prior) == 0, "added")
        .when(F.sum(num_current) == 0, "removed")
        .when(bool_or((num_prior == 0) | (num_current == 0)), "hash_changed")
        .when(bool_or("differs"), "details_changed")
    )
    classified_ids = hash_counts.groupBy("customer_id").agg(
        change_kind.alias("change_kind"),
        F.sum(num_prior).alias("prior_records"),
        F.sum(num_current).alias("current_records"),
    )
    return classified_ids.filter(isnotnull("change_kind"))


def get_customer_table(
    spark: SparkSession, layer: Layer, name: str = "merged_customers"
) -> IncrementalTable:
    return IncrementalTable(spark, layer, name, key="customer_id")


def start_customers(
    table: IncrementalTable, raw_customers: DataFrame, loaded_on: date
) -> None:
    """Run the initial load from the first extract, unless the table already exists."""
    table.start(_add_load_metadata(cleaned_customers(raw_customers), loaded_on))


def merge_extract(
    table: IncrementalTable, raw_customers: DataFrame, loaded_on: date
) -> MergeCounts:
    """Upsert the records of new or changed ids and soft-delete the ids missing from the extract.

    The merge is atomic and idempotent: changes are computed against the stored table and committed in one step, so
    an interrupted merge leaves the table unchanged and a repeated merge is a no-op.
    """
    spark = raw_customers.sparkSession
    source = cleaned_customers(raw_customers)
    target = table.read().filter(~col("is_deleted"))
    is_added = col("change_kind") == "added"
    is_removed = col("change_kind") == "removed"
    conditions = {
        "inserted": is_added,
        "replaced": ~is_added & ~is_removed,
        "deleted": is_removed,
    }
    metrics = {name: count_if(condition) for name, condition in conditions.items()}
    changes = write_files(
        find_changed_ids(target, source),
        allocate_scratch_folder(spark, "changed-ids"),
        metrics=metrics,
    )
    if changes.rows:
        upserts = lookup_join(
            source, changes.read().filter(~is_removed), "customer_id", "left_semi"
        )
        deletes = lookup_join(
            target, changes.read().filter(is_removed), "customer_id", "left_semi"
        )
        batch = union_by_name(
            [
                _add_load_metadata(upserts, loaded_on),
                deletes.withColumn("is_deleted", lit(True)),
            ]
        )
        table.apply(f"{loaded_on}.{len(table.batches) + 1}", batch)
    discard(spark, changes.path)

    counts = MergeCounts(**changes.metrics)
    log.info("merged the extract of %s into %s: %s", loaded_on, table.view, counts)
    return counts


def _add_load_metadata(customers: DataFrame, loaded_on: date) -> DataFrame:
    return customers.distinct().withColumns(
        {
            "customer_sk": surrogate_key(),
            "record_hash": record_hash(),
            "loaded_on": lit(loaded_on),
            "is_deleted": lit(False),
        }
    )
