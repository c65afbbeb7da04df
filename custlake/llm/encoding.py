"""Tokenization with the ``tokenizers`` library, encoding distinct words rather than whole texts."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from custlake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    unflatten_bytes,
    unflatten_lists,
    numbered,
    lengths_to_offsets,
)
from custlake.llm.tasks import MEGABYTE, with_computed_columns
from custlake.llm.words import is_whitespace

BLOCK_BYTES = 4 * MEGABYTE
SPAN_CACHE_BYTES = 32 * MEGABYTE
SPANS_PER_CALL = 128


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file so Spark can ship its contents to tasks. Bare filenames are resolved in TOKENIZER_DIR."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer has no normalizer and splits only on the standard byte-level regex and literal tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex always ends a match, regardless of context.

    These occur where whitespace follows non-whitespace, and where a period or comma follows a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous = data[2:-1]
    current = data[3:]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_space = (
        (previous <= 32)
        | (data[1:-2] == 0xC2)
        | ((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary[3:-1] = (is_whitespace(current) & ~after_space) | (
        ((current == ord(".")) | (current == ord(","))) & after_letter
    )
    return is_boundary


def encode_by_spans(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Tokenize texts by splitting them at safe boundaries and calling ``encode`` once on the deduplicated spans."""
    data, offsets = flatten_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    span_indices, unique_spans = numbered(unflatten_bytes(data, boundaries))
    return join_lists(
        encode(unique_spans).take(span_indices), np.searchsorted(boundaries, offsets)
    )


def join_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    values, value_offsets = flatten_lists(lists)
    return unflatten_lists(values, value_offsets[offsets])


class Encoder:
    """A tokenizer with a size-limited span cache. It never adds special tokens or truncates."""

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(vocabulary)
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_spans = is_plain_byte_level(config)
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        self._known_spans = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = flatten_lists(
            encode_by_spans(texts, self._look_up)
            if self._by_spans
            else self._tokenize(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, spans: pa.Array) -> pa.ListArray:
        span_indices = pc.index_in(self._known_spans, spans)
        hit_indices = span_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(spans)), hit_indices)
        new_spans = spans.take(miss_indices)
        new_ids = self._tokenize_spans(new_spans)
        ids = pa.concat_arrays(
            [self._known_ids.filter(span_indices.is_valid()), new_ids]
        )
        if self._known_spans.nbytes + self._known_ids.nbytes < SPAN_CACHE_BYTES:
            self._known_spans = pa.concat_arrays([self._known_spans, new_spans])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(pc.inverse_permutation(np.append(hit_indices, miss_indices)))

    def _tokenize_spans(self, spans: pa.Array) -> pa.ListArray:
        """Tokenize concatenated spans to amortize call overhead, then split the ids per span by token byte length."""
        data, offsets = flatten_bytes(spans)
        is_batch_boundary = ~_find_safe_boundaries(data)[offsets]
        is_batch_boundary[::SPANS_PER_CALL] = True
        ids, _ = flatten_lists(
            self._tokenize(unflatten_bytes(data, offsets[is_batch_boundary]))
        )
        return unflatten_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encode([text])[0].ids for text in texts.to_pylist()), pa.list_(pa.int32())
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return Encoder(vocabulary)


def compute_checksums(id_lists: pa.Array) -> list[int]:
    """Compute the unsigned CRC-32 of each id list as little-endian 32-bit integers; 0 for a null or empty list."""
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<u4")
    return [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())]


def with_checksums(df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column by applying :func:`compute_checksums` to ``ids``."""
    return with_computed_columns(
        df, lambda id_lists: [compute_checksums(id_lists)], "ids_crc32 long", ["ids"]
    )
