"""Helpers for running vectorized code in Spark tasks on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlake.llm.arrays import lengths_to_offsets
from custlake.operators.naming import make_unique_column_name
from custlake.operators.sizing import fits_broadcast
from custlake.operators.skew import find_hot_keys, is_hot_key, compute_row_salt
from custlake.session import get_shuffle_partitions
from custlake.shipping import ship_library
from custlake.sinks.files import WriteResult, write_files
from custlake.workspace import allocate_scratch_folder

MEGABYTE = 1024 * 1024
# Groups are a few megabytes each, so a task sorts a few hundred megabytes and is cheap to retry.
GROUPS_PER_TASK = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_blocks(
    values: pa.Array | pa.ChunkedArray, block_size: int
) -> Iterator[tuple[slice, pa.Array]]:
    """Split strings or lists into blocks of at most ``block_size`` bytes or elements, yielding each with its row slice.

    An oversized value gets its own block. Null strings become empty. At least one block is always yielded.
    """
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    is_text = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    lengths = pc.binary_length(values) if is_text else values.value_lengths()
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < max(len(values), 1):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
            start + 1,
        )
        block = values[start:stop]
        yield slice(start, stop), block.fill_null("") if is_text else block
        start = stop
    # Arrow's allocator would otherwise retain the blocks' working memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    rows: DataFrame,
    compute_fn: Callable[..., Sequence],
    output_ddl: str,
    inputs: Sequence[str] = ("text",),
    block_size: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute_fn`` to blocks of the ``inputs`` columns.

    ``compute_fn`` returns one array per output column. Only the inputs are sent to Python, and the first one determines
    the block boundaries. No shuffle is required.
    """
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_batch(*batch: pa.Array) -> pa.Array:
        results = []
        for row_slice, block in iter_blocks(batch[0], block_size):
            arrays = compute_fn(block, *[column[row_slice] for column in batch[1:]])
            typed_arrays = [
                pa.array(array, field.type)
                for array, field in zip(arrays, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(typed_arrays, fields=fields))
        return pa.concat_arrays(results)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in every filter on its output.
    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = make_unique_column_name(rows, "result")
    output_cols = {name: col(result_col)[name] for name in schema.names}
    return (
        rows.withColumn(result_col, compute_udf(*inputs))
        .withColumns(output_cols)
        .drop(result_col)
    )


def count_by_label(
    docs: DataFrame,
    label_col: str,
    count_fn: Callable[[pa.Array], pa.Table],
    output_ddl: str,
    block_size: int = MEGABYTE,
) -> DataFrame:
    """Compute partial counts by applying ``count_fn`` to blocks of texts that share a label.

    Returns the columns in ``output_ddl`` plus ``label_col``.
    """
    ship_library(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_value in batch[label_col].unique().drop_null():
                for _, texts in iter_blocks(
                    batch["text"].filter(pc.equal(batch[label_col], label_value)),
                    block_size,
                ):
                    counts = count_fn(texts)
                    yield from counts.append_column(
                        label_col, pa.repeat(label_value, len(counts))
                    ).to_batches()

    return docs.select(label_col, "text").mapInArrow(
        count_partition, StructType.fromDDL(output_ddl).add(docs.schema[label_col])
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def row_hash() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different texts."""
    return xxhash64(col("doc_id").cast("long"), coalesce("text", lit("")))


def assign_pools(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to pools of about ``pool_bytes`` each.

    Returns a DataFrame of ``doc_id``, ``text``, ``row_hash`` and ``pool``, and the number of pools. Assignment is by
    hash, so duplicate texts and documents from the same source are spread across all pools. Hot ids are salted to
    spread their rows too.
    """
    texts = select_id_and_text(docs).withColumn("row_hash", row_hash())
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_pools = total_bytes // pool_bytes + 1
    ids = texts.select("doc_id")
    salt = when(
        is_hot_key(
            "doc_id", {} if fits_broadcast(ids) else find_hot_keys("doc_id", ids)
        ),
        compute_row_salt(),
    )
    return (
        texts.withColumn(
            "pool", pmod(xxhash64("row_hash", salt), lit(n_pools)).cast("int")
        ),
        n_pools,
    )


def group_round_robin(rows: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col``, an integer id below ``n_groups``, assigning groups to partitions round-robin.

    This balances tasks better than hash partitioning. Spark does not resize these partitions, so their number exceeds
    the session's shuffle partition count when needed to avoid oversized tasks.
    """
    n_partitions = max(
        min(n_groups, get_shuffle_partitions(rows.sparkSession)),
        -(-n_groups // GROUPS_PER_TASK),
    )
    return rows.repartitionById(n_partitions, group_col).groupBy(group_col)


def store(
    rows: DataFrame, label: str, folder: str | None = None, **metrics: Column
) -> WriteResult:
    """Materialize a step's result in a shared scratch folder, truncating its lineage and freeing its shuffle files."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        folder = folder or allocate_scratch_folder(spark, label)
        return write_files(
            rows, folder, mode="error", metrics=metrics, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
