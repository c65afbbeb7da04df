"""Vectorised word tokenization for a block of texts, splitting on ASCII whitespace (32 and 9 to 13)."""

from __future__ import annotations

import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from custlake.llm.arrays import (
    flatten_bytes,
    unflatten_bytes,
    numbered,
    lengths_to_offsets,
    mix64,
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def encode_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all words as a flat array, along with the word offsets.

    Each word is padded with a 0 on both sides. Characters other than letters and combining marks also map to 0.
    """
    separator = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(words), space, separator)
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points * _build_character_table()[code_points], lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


@cache
def _build_character_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[match.start() : match.end()] = True
    return table


class Words:
    """The words of a block as one flat sequence. Text ``i`` spans the word indices ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_bytes(texts)
        whitespace_mask = is_whitespace(self.data)
        self._filled = ~whitespace_mask
        boundary_before = np.append(True, whitespace_mask)
        boundary_at = np.append(whitespace_mask, True)
        boundary_before[self.text_offsets] = boundary_at[self.text_offsets] = True
        self.starts = np.flatnonzero(boundary_before[:-1] & self._filled)
        self.ends = np.flatnonzero(boundary_at[1:] & self._filled) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        return unflatten_bytes(
            self.data[self._filled], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary-encoded words: each word's vocabulary index, and the block's vocabulary."""
        return numbered(self.strings)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def hashed_windows(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and a 64-bit hash of every window, in text order.

        With ``whole_if_short``, a text with at least one word but fewer than ``width`` counts as a single window.
        """
        word_ids, vocabulary = self.numbered
        hashes, span = hash_strings(vocabulary)[word_ids], 1
        short_rows = np.flatnonzero(
            (self.counts > 0) & (self.counts < width) & whole_if_short
        )
        short_hashes = [
            xxhash.xxh3_64_intdigest(
                hashes[self.first[row] : self.first[row + 1]].tobytes()
            )
            for row in short_rows
        ]
        while span < width:
            step = min(span, width - span)
            hashes, span = mix64(hashes[:-step]) + hashes[step:], span + step
        starts = self.window_starts(width)
        insert_at = np.searchsorted(starts, self.first[short_rows])
        return np.insert(starts, insert_at, self.first[short_rows]), np.insert(
            hashes[starts], insert_at, np.array(short_hashes, np.uint64)
        )
