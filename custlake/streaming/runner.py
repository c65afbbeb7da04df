"""Shared streaming utilities: the file source, deduplication and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, localtimestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from custlake.functions.dates import midnight
from custlake.sinks.incremental import IncrementalTable
from custlake.workspace import scratch_scope

# Without a watermark, state outgrows the heap, so use RocksDB unless the session configures another state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder of Parquet files, read recursively with a limit on the files per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: IncrementalTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def order_time_cutoff(as_of: date | None) -> Column:
    """Return the latest allowed order timestamp: 00:00 on ``as_of`` if given, otherwise the batch's processing time."""
    return localtimestamp() if as_of is None else midnight(as_of)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, with the batch timestamp as ``arrived_at``.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew a single task.
    """
    aggregated_df = (
        stream_df.withColumn("arrived_at", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )
    return aggregated_df.filter(col("arrived_at") == col("last_seen_at")).drop(
        "last_seen_at"
    )


def start(
    stream_df: DataFrame,
    table: IncrementalTable,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamJob:
    """Start a query that stops after the available files, or runs indefinitely given an interval such as "5 minutes".

    ``write_batch`` must apply the batch to ``table`` under its batch ID as its last step, so that a batch replayed
    after a restart is detected. The checkpoint is stored inside the table's folder to keep the two together.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )

    # A query copies the session config when it starts, so the config can be restored immediately afterwards.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return StreamJob(
            writer.start(checkpointLocation=f"{table.path}/_checkpoint"), table
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
