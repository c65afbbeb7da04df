"""Prefilter for duplicate text detection that flags word windows (n-grams) that may occur in multiple documents.

Most windows occur in only one document, and shuffling each with its position would move many times the size of the
text. Instead, documents are partitioned into pools. Each pool emits one short key per distinct window, packed by
bucket, and emits it twice if several of its documents contain it. Each bucket returns the keys it received more than
once. This limits skew: even a window found in a third of the corpus is shuffled only twice per pool.

Keys can collide, so the filter produces a few false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from custlake.llm.arrays import (
    flatten_bytes,
    unflatten_bytes,
    lengths_to_offsets,
    find_run_starts,
    sum_segments,
)
from custlake.llm.tasks import MEGABYTE, assign_pools, iter_blocks, group_round_robin
from custlake.llm.words import Words
from custlake.shipping import ship_library

POOL_BYTES = 4 * MEGABYTE
# Hashing windows uses many times the memory of the raw text, so each pool is processed in blocks of this size.
BLOCK_BYTES = MEGABYTE

_KEYS_SCHEMA = "pool int, bucket int, keys binary"


class Windows(NamedTuple):
    """A block's windows in text order, each with its row index, first word index, hash and whether it may recur."""

    words: Words
    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    recurs: np.ndarray


def map_recurring_windows(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[pa.Table, Windows], pa.Table],
    schema: str,
    *,
    as_shingles: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to each block of documents and its windows of ``width`` words, and return the combined rows.

    With ``as_shingles``, text is ASCII-lowercased, and a text shorter than ``width`` words becomes a single shingle.
    """
    ship_library(docs.sparkSession)
    # Use as many buckets as pools, so each bucket receives about as many keys as one pool emits.
    pooled_docs, n_buckets = assign_pools(docs, pool_bytes)

    def hash_windows(
        texts: pa.Array,
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(pc.ascii_lower(texts) if as_shingles else texts)
        starts, hashes = words.hashed_windows(width, whole_if_short=as_shingles)
        # The upper 32 bits of a key hold its bucket id, which is stored only once per row of packed keys.
        return (
            words,
            starts,
            hashes,
            ((hashes >> 32) % n_buckets << 32 | hashes.astype(np.uint32)).view(
                np.int64
            ),
        )

    def extract_keys(texts: pa.Array) -> np.ndarray:
        words, starts, _, keys = hash_windows(texts)
        return np.append(
            _cap_key_occurrences(1, keys),
            _cap_key_occurrences(1, _find_multi_row_keys(keys, words.rows[starts])),
        )

    def emit_pool_keys(pool: pa.Table) -> pa.Table:
        keys = _cap_key_occurrences(
            2,
            np.concatenate(
                [
                    extract_keys(texts)
                    for _, texts in iter_blocks(pool["text"], BLOCK_BYTES)
                ]
            ),
        )
        bucket_starts = find_run_starts(keys >> 32)
        pool_ids = np.full(len(bucket_starts), pool["pool"][0].as_py())
        return _pack_keys(
            pool_ids,
            keys[bucket_starts] >> 32,
            keys.astype(np.uint32),
            np.append(bucket_starts, len(keys)),
        )

    def flag_windows(texts: pa.Array, recurring_keys: np.ndarray) -> Windows:
        words, starts, hashes, keys = hash_windows(texts)
        return Windows(
            words,
            words.rows[starts],
            starts,
            hashes,
            _is_in_sorted(keys, recurring_keys),
        )

    def process_pool(pool: pa.Table, packets: pa.Table) -> pa.Table:
        low_bits, offsets = _unpack_keys(packets)
        recurring_keys = np.sort(
            np.repeat(packets["bucket"].to_numpy().astype(np.int64), np.diff(offsets))
            << 32
            | low_bits
        )
        blocks = iter_blocks(pool["text"], BLOCK_BYTES)
        return pa.concat_tables(
            [
                map_fn(pool[rows], flag_windows(texts, recurring_keys))
                for rows, texts in blocks
            ]
        )

    pools = group_round_robin(pooled_docs, "pool", n_buckets)
    shared_keys = group_round_robin(
        pools.applyInArrow(emit_pool_keys, _KEYS_SCHEMA), "bucket", n_buckets
    ).applyInArrow(_find_shared_keys, _KEYS_SCHEMA)
    return pools.cogroup(
        group_round_robin(shared_keys, "pool", n_buckets)
    ).applyInArrow(process_pool, schema)


def _find_shared_keys(packets: pa.Table) -> pa.Table:
    keys, offsets = _unpack_keys(packets)
    is_shared = _is_in_sorted(keys, _find_duplicate_keys(keys))
    counts = sum_segments(is_shared, offsets)
    pool_ids, bucket_ids = (packets[name].to_numpy() for name in ("pool", "bucket"))
    return _pack_keys(
        pool_ids, bucket_ids, keys[is_shared], lengths_to_offsets(counts)
    ).filter(counts > 0)


def _pack_keys(
    pool_ids: np.ndarray, bucket_ids: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    id_columns = {
        "pool": pa.array(pool_ids, pa.int32()),
        "bucket": pa.array(bucket_ids, pa.int32()),
    }
    return pa.table(
        {**id_columns, "keys": unflatten_bytes(keys, 4 * offsets, binary=True)}
    )


def _unpack_keys(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packets["keys"].combine_chunks())
    return data.view(np.uint32), offsets // 4


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]


def _cap_key_occurrences(limit: int, keys: np.ndarray) -> np.ndarray:
    """Return the keys in ascending order, keeping at most ``limit`` occurrences of each."""
    sorted_keys = np.sort(keys)
    return np.append(
        sorted_keys[:limit],
        sorted_keys[limit:][sorted_keys[limit:] != sorted_keys[:-limit]],
    )


def _is_in_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    found = np.zeros(len(keys), bool)
    if len(sorted_values):
        # Look up keys in sorted order for better CPU cache locality.
        order = np.argsort(keys)
        found[order] = (
            sorted_values.take(np.searchsorted(sorted_values, keys[order]), mode="clip")
            == keys[order]
        )
    return found


def _find_multi_row_keys(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    duplicate_indices = np.flatnonzero(_is_in_sorted(keys, _find_duplicate_keys(keys)))
    duplicate_indices = duplicate_indices[np.argsort(keys[duplicate_indices])]
    keys = keys[duplicate_indices]
    rows = rows[duplicate_indices]
    return keys[1:][(keys[1:] == keys[:-1]) & (rows[1:] != rows[:-1])]
