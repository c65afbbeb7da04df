"""Broadcast and partitioning decisions based on the optimizer's size estimates. No data is scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custlake.session import get_shuffle_partitions

# Spark's minimum file split size, and the smallest input worth a task when per-row work is expensive.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 64 * 1024
# On-disk bytes per aggregation task; its hash tables are many times larger. The session setting overrides this.
GROUPING_BYTES = 8 * 1024 * 1024
GROUPING_BYTES_SETTING = "spark.custlake.groupingBytesPerTask"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``sizeInBytes`` estimate shown by ``df.explain("cost")``. PySpark has no public API for it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to read on all cores, ahead of expensive per-row work.

    A large input is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // MIN_TASK_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // MIN_SPLIT_BYTES) + 1
        else df
    )


def estimate_grouping_tasks(df: DataFrame, size_bytes: int | None = None) -> int:
    """Estimate the task count for a high-cardinality aggregation, keeping task size bounded as the input grows.

    ``size_bytes`` is the on-disk size of the groups, and defaults to the total size of the source tables of ``df``.
    A source of unknown size, such as a database, falls back to the session's shuffle partition count.
    """
    spark = df.sparkSession
    if size_bytes is None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size_bytes = sum(
            leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
        )
        if size_bytes >= spark._jconf.defaultSizeInBytes():
            return get_shuffle_partitions(spark)
    bytes_per_task = int(spark.conf.get(GROUPING_BYTES_SETTING, str(GROUPING_BYTES)))
    return max(
        size_bytes // bytes_per_task + 1,
        min(size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
    )
