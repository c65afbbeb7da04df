"""Compaction of the small files produced by repeated appends to a table."""

from __future__ import annotations

import logging
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from custlake import storage
from custlake.config import Layer
from custlake.operators.skew import compute_row_salt
from custlake.operators.stacking import create_metadata_df
from custlake.sinks.standby import PartitionRewriter

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


class FileStats(NamedTuple):
    """The number and total size of a partition's data files."""

    count: int
    size: int


class CompactionResult(NamedTuple):
    partition: str
    before: FileStats
    after: FileStats


def compact(
    spark: SparkSession,
    layer: Layer,
    table_name: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact only the partitions that have more files than needed at the target file size.

    The data is unchanged and the table stays readable. An interrupted compaction is completed by the next run, which
    must happen before any other write to the table.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    rewriter = PartitionRewriter(spark, layer, table_name)
    stats_before = _get_partition_file_stats(spark, rewriter)
    target_file_counts = {
        partition: -(-stats.size // target_bytes)
        for partition, stats in stats_before.items()
    }
    to_compact = {
        partition: target
        for partition, target in target_file_counts.items()
        if stats_before[partition].count > target
    }

    def repartition_to_target_files(df: DataFrame) -> DataFrame:
        plan = zip(
            to_compact, to_compact.values(), accumulate(to_compact.values(), initial=0)
        )
        # Safe to broadcast: the plan has one row per partition and already fits in driver memory.
        plan_df = broadcast(
            create_metadata_df(
                spark, plan, "_partition string, _files int, _first_file int"
            )
        )
        joined_df = df.withColumn("_partition", rewriter.partition_of()).join(
            plan_df, "_partition"
        )
        salted_df = joined_df.withColumn(
            "_file",
            col("_first_file") + pmod(compute_row_salt(joined_df), col("_files")),
        )
        return salted_df.repartitionById(sum(to_compact.values()), "_file").drop(
            *plan_df.columns, "_file"
        )

    if to_compact:
        rewriter.replace(
            rewriter.read(to_compact),
            rewriter.row_counts(to_compact),
            repartition_to_target_files,
        )
    stats_after = (
        _get_partition_file_stats(spark, rewriter) if to_compact else stats_before
    )
    log.info(
        "%s: compacted %d of %d partitions",
        table_name,
        len(to_compact),
        len(stats_before),
    )
    return [
        CompactionResult(partition, stats, stats_after[partition])
        for partition, stats in sorted(stats_before.items())
    ]


def _get_partition_file_stats(
    spark: SparkSession, rewriter: PartitionRewriter
) -> dict[str, FileStats]:
    files_by_partition = storage.list_data_files(spark, rewriter.home).groupBy(
        rewriter.partition_of(col("path"))
    )
    return {
        partition: FileStats(*stats)
        for partition, *stats in files_by_partition.agg(
            F.count("*"), F.sum("length")
        ).collect()
    }
