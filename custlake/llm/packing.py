"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a document of n tokens costs O(n) in the dense layers and O(n^2) in
attention. Sequences of equal length can therefore differ in cost, and one straggler delays a whole training step.
Documents are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

Because this algorithm is sequential, the corpus is randomly partitioned into pools of bounded size that are packed in
parallel. All pools have the same length distribution, so they end up with about the same cost per sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from custlake.llm.arrays import unflatten_lists, lengths_to_offsets
from custlake.llm.encoding import (
    BLOCK_BYTES,
    compute_checksums,
    encoder_for,
    read_vocabulary,
)
from custlake.llm.tasks import MEGABYTE, assign_pools, iter_blocks, group_round_robin
from custlake.shipping import ship_library

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece of n tokens.

    A causal transformer with hidden size d takes 24 * d^2 * n + 2 * d * n^2 operations. The defaults assume d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    """A span of ``length`` tokens from position ``start`` of a document, with its assigned sequence and offset."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, and the token ``ids`` with their checksum ``ids_crc32``.
    Sequence ids are unique but not consecutive. Null or empty text encodes to just ``end_id``. Every row is treated
    as a document, even if its id is null or duplicated. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    vocabulary = read_vocabulary(tokenizer_file)
    ship_library(docs.sparkSession)
    pooled_docs, n_pools = assign_pools(docs, pool_bytes)

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Sort so that task retries break ties deterministically, regardless of input row order.
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        # Tokenization uses many times the memory of the raw text, so process the pool in smaller blocks.
        blocks = [
            encoder_for(vocabulary).encode(texts, end_id)
            for _, texts in iter_blocks(pool["text"], MEGABYTE)
        ]
        doc_lengths = np.concatenate([np.diff(offsets) for _, offsets in blocks])
        doc_idx, start, length, seq_idx, offset = np.array(
            assign_pieces(doc_lengths.tolist(), capacity, cost_model)
        ).T
        token_ids = unflatten_lists(
            np.concatenate([ids for ids, _ in blocks]), lengths_to_offsets(length)
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "ids_crc32": compute_checksums(token_ids),
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": seq_idx * n_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "ids": token_ids,
            }
        )

    return group_round_robin(pooled_docs, "pool", n_pools).applyInArrow(
        pack_pool, PIECES_SCHEMA
    )


def assign_pieces(
    doc_lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[Piece]:
    """Pack documents of the given lengths into the fewest sequences possible, returning pieces in document order.

    A document is split only when it fits in no sequence. It then fills the sequence with the most remaining capacity,
    and the remainder is requeued by length.
    """
    n_sequences = -(-sum(doc_lengths) // capacity)
    pending = [(-size, doc_idx, 0) for doc_idx, size in enumerate(doc_lengths) if size]
    heapq.heapify(pending)
    # A sequence stays in the heap keyed by length until the next piece fits, then moves to the heap keyed by cost.
    length_heap = [(0, 0.0, seq_idx) for seq_idx in range(n_sequences)]
    cost_heap = []
    pieces = []
    while pending:
        size, doc_idx, start = heapq.heappop(pending)
        size = -size
        while length_heap and length_heap[0][0] + size <= capacity:
            seq_len, seq_cost, seq_idx = heapq.heappop(length_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_len, seq_idx))
        if cost_heap:
            seq_cost, seq_len, seq_idx = heapq.heappop(cost_heap)
        else:
            seq_len, seq_cost, seq_idx = heapq.heappop(length_heap)
        length = min(size, capacity - seq_len)
        pieces.append(Piece(doc_idx, start, length, seq_idx, seq_len))
        heapq.heappush(
            length_heap, (seq_len + length, seq_cost + cost_model(length), seq_idx)
        )
        if length < size:
            heapq.heappush(pending, (length - size, doc_idx, start + length))
    return sorted(pieces)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with its ``doc_ids``, piece ``lengths`` and token ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").cast("int").alias("fill")
    )
    pad_length = when(bit_count("fill") == 1, 0).otherwise(capacity - col("fill"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        concat(flatten("parts.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "ids"
        ),
    )
