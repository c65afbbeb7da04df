"""Erasure of closed accounts from the ingested tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, when

from custlake.changes.history import is_delete
from custlake.config import Layer, quoted
from custlake.operators.ranking import first_per_key
from custlake.operators.skew import lookup_join
from custlake.session import run_concurrently
from custlake.sinks import catalog
from custlake.sinks.standby import PartitionRewriter
from custlake.workspace import staged

log = logging.getLogger(__name__)

_CLOSED = "_closed"


class ErasureResult(NamedTuple):
    table: str
    rows_before: int
    rows_affected: int


def find_closed_accounts(revisions: DataFrame) -> DataFrame:
    """Return the ids whose latest change log entry is a delete. Reopened accounts are excluded."""
    entries = revisions.filter(isnotnull("customer_id"))
    latest_entries = first_per_key(
        entries, ["customer_id"], [desc("changed_at"), desc("revision_id")]
    )
    return latest_entries.filter(is_delete()).select("customer_id")


def erase_accounts(
    spark: SparkSession,
    layer: Layer,
    *,
    change_log: str,
    remove_from: Sequence[str],
    detach_in: Sequence[str],
) -> list[ErasureResult]:
    """Delete closed accounts' rows from ``remove_from`` tables and null their ``customer_id`` in ``detach_in`` tables.

    The ``change_log`` table identifies the closed accounts, so it is erased last: retrying an interrupted run then
    finds the same accounts. Only partitions containing a closed account are rewritten.
    """
    rewriters = {
        name: PartitionRewriter(spark, layer, name)
        for name in (change_log, *remove_from, *detach_in)
    }
    accounts = find_closed_accounts(
        catalog.read_table(spark, layer.table(change_log))
    ).withColumn(_CLOSED, lit(True))
    with staged(accounts, "closed-accounts") as closed_ids:

        def erase(name: str) -> ErasureResult:
            df = catalog.read_table(spark, layer.table(name))
            result = ErasureResult(
                name,
                *_erase_table(
                    rewriters[name], df, closed_ids, keep_rows=name in detach_in
                ),
            )
            log.info(
                "%s: %d of %d rows belonged to closed accounts",
                name,
                result.rows_affected,
                result.rows_before,
            )
            return result

        return [
            *run_concurrently(spark, erase, [*remove_from, *detach_in]),
            erase(change_log),
        ]


def _erase_table(
    rewriter: PartitionRewriter, df: DataFrame, closed_ids: DataFrame, keep_rows: bool
) -> tuple[int, int]:
    """Rewrite the affected partitions and return (rows before, rows affected). One scan of the ids finds all three."""
    ids = df.select("customer_id", rewriter.partition_of().alias("partition"))
    flagged = lookup_join(ids, closed_ids, "customer_id", "left")
    counts = (
        flagged.groupBy("partition")
        .agg(count("*").alias("rows"), count(_CLOSED).alias("affected"))
        .collect()
    )
    rows_after = {
        partition: total if keep_rows else total - affected
        for partition, total, affected in counts
        if affected
    }
    if rows_after:
        rewriter.replace(
            _remove_or_detach_accounts(
                rewriter.read(rows_after), closed_ids, keep_rows
            ),
            rows_after,
        )
    return sum(stats.rows for stats in counts), sum(stats.affected for stats in counts)


def _remove_or_detach_accounts(
    df: DataFrame, closed_ids: DataFrame, keep_rows: bool
) -> DataFrame:
    flagged = lookup_join(df, closed_ids, "customer_id", "left")
    is_open = isnull(_CLOSED)
    if keep_rows:
        result = flagged.withColumn("customer_id", when(is_open, col("customer_id")))
    else:
        result = flagged.filter(is_open)
    return result.select(*map(quoted, df.columns))
