"""Parquet storage for a tokenized corpus, laid out for predicate pushdown and column pruning.

``tokens/`` has one file per shard and one row per document, sorted by ``doc_id`` within and across files. Token ids are
a list column. Row groups and pages are small and indexed, so a filter on ``doc_id`` or on a token offset skips
unrelated pages, and metadata queries read no token ids. ``shards/`` holds each shard's start offset in the global token
stream. It is written last, so it also marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from custlake.llm.arrays import unflatten_lists
from custlake.llm.encoding import BLOCK_BYTES, encoder_for, read_vocabulary
from custlake.llm.tasks import MEGABYTE, select_id_and_text, iter_blocks
from custlake.operators.sizing import estimate_size_bytes
from custlake.operators.skew import compute_row_salt
from custlake.shipping import ship_library

TOKENS_SCHEMA = "shard int, doc_id long, shard_start long, shard_stop long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, first_token long, shard_tokens long"

# Broadcast threshold for the shards table, enough for a few million shards.
BROADCAST_SHARDS_BYTES = 32 * MEGABYTE


@dataclass(frozen=True)
class Layout:
    """Parquet layout options. ``encoding`` applies to token ids; the ascending metadata is always delta-encoded."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * MEGABYTE
    page_bytes: int = 128 * 1024
    page_documents: int = 128
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"unknown encoding {self.encoding!r}; expected dictionary or delta"
            )

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Parquet v2 uses DELTA_BINARY_PACKED for integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. A document's ``start`` is the total token count of all preceding documents."""

    spark: SparkSession
    path: str

    def documents(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents or an inclusive ``doc_id`` range."""
        tokens = self._tokens()
        if first_id is not None:
            tokens = tokens.filter(col("doc_id") >= first_id)
        if last_id is not None:
            tokens = tokens.filter(col("doc_id") <= last_id)
        return self._placed(tokens)

    def metadata(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``n_tokens`` for all documents."""
        return self.documents().drop("ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at offsets ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document slice."""
        overlaps = (col("first_token") < stop) & (
            col("first_token") + col("shard_tokens") > start
        )
        shard = struct("shard", "first_token")
        first_shard, last_shard = (
            self._shards().filter(overlaps).agg(F.min(shard), F.max(shard)).first()
        )
        in_range = lit(False)
        if first_shard and start < stop:
            in_range = (
                col("shard").between(first_shard.shard, last_shard.shard)
                & (
                    (col("shard") > first_shard.shard)
                    | (col("shard_stop") > start - first_shard.first_token)
                )
                & (
                    (col("shard") < last_shard.shard)
                    | (col("shard_start") < stop - last_shard.first_token)
                )
            )
        slice_start = greatest("start", lit(start))
        slice_stop = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return self._placed(self._tokens().filter(in_range)).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = self._shards()
        if estimate_size_bytes(shards) <= BROADCAST_SHARDS_BYTES:
            shards = broadcast(shards)
        start = col("first_token") + col("shard_start")
        return tokens.join(shards, "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: Layout = Layout(),
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write a token store to the new folder ``path``.

    A null or empty text encodes to just ``end_id``. Null ids sort first, and rows with the same id are all kept,
    ordered by text hash. Empty input produces an empty store. Each partition of the single shuffle becomes a shard.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_file)
    ship_library(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice, texts in iter_blocks(batch["text"], BLOCK_BYTES):
                ids, offsets = encoder_for(vocabulary).encode(texts, end_id)
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][row_slice],
                        "doc_id": batch["doc_id"][row_slice],
                        "shard_start": tokens_written + offsets[:-1],
                        "shard_stop": tokens_written + offsets[1:],
                        "n_tokens": np.diff(offsets),
                        "ids": unflatten_lists(ids, offsets),
                    }
                )
                tokens_written += len(ids)

    # The range partitioner collects a sample of its keys on the driver, so key on a hash instead of the full text.
    keyed = select_id_and_text(docs).withColumns(
        {"text_hash": xxhash64("text"), "copy": compute_row_salt()}
    )
    sorted_docs = keyed.repartitionByRange(
        "doc_id", "text_hash", "copy"
    ).sortWithinPartitions("doc_id", "text_hash")
    encoded = sorted_docs.select(
        spark_partition_id().alias("shard"), "doc_id", "text"
    ).mapInArrow(encode_shard, TOKENS_SCHEMA)
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

    tokens = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # An unpartitioned window is safe here: it has one row per file, not per document.
    first_token = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.select(
        "shard", first_token.alias("first_token"), "shard_tokens"
    ).write.parquet(f"{path}/shards")
    return TokenStore(spark, path)
