"""Byte-level BPE that replays merges over a corpus instead of encoding one word at a time.

Each task stores the distinct words in its shard of the corpus as a single linked list of bytes and indexes the
positions of every mergeable token pair. Merges are then applied in rank order, each at all of its positions at once,
and only the adjacent pairs are reindexed. A word's token ids do not depend on other words, so shards are processed
independently and no shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from custlake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    unflatten_bytes,
    unflatten_lists,
    numbered,
    lengths_to_offsets,
    find_run_starts,
    sum_segments,
)
from custlake.llm.encoding import encode_by_spans, join_lists, read_vocabulary
from custlake.llm.tasks import MEGABYTE, with_computed_columns

# The standard pre-tokenization regex for byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARE_BYTES = 8 * MEGABYTE

_NONE = -1
_mask_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), "\uffff").normalize_str


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    share_bytes: int = SHARE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column by encoding each match of ``pattern`` in the full text with a ``.tiktoken`` rank file.

    No special tokens are used. Null or empty texts produce no ids, and duplicate rows are preserved. Each replay
    processes at most ``share_bytes`` of text, or a single text that exceeds that limit.
    """
    vocabulary = read_vocabulary(ranks_file)
    return with_computed_columns(
        docs,
        lambda texts: [_ranks(vocabulary).encode(texts, pattern)],
        "ids array<int>",
        block_size=share_bytes,
    )


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null or empty lists give empty bytes; unknown ids raise."""
    vocabulary = read_vocabulary(ranks_file)
    return with_computed_columns(
        df, lambda ids: [_ranks(vocabulary).decode(ids)], "decoded binary", ["ids"]
    )


def round_trip(
    docs: DataFrame, ranks_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, using one Python worker per task instead of two."""
    vocabulary = read_vocabulary(ranks_file)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _ranks(vocabulary).encode(texts, pattern)
        return [ids, _ranks(vocabulary).decode(ids)]

    return with_computed_columns(
        docs,
        encode_and_decode,
        "ids array<int>, decoded binary",
        block_size=SHARE_BYTES,
    )


class MergeRanks:
    """A BPE vocabulary in which each token's id is the rank of the merge that produces it."""

    def __init__(self, vocabulary: str):
        lines = (line.rpartition(" ") for line in vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        merges = sorted(
            (*pair, rank)
            for token, rank in ranks.items()
            if (pair := _find_merge_pair(token, ranks))
        )
        # Append a sentinel greater than every pair to keep binary search results in bounds.
        left, right, self._merged = np.array(
            [*merges, (len(self.tokens), 0, _NONE)], np.int64
        ).T
        self._pairs = left << 32 | right
        # Tokens that merge into a lower-ranked token. Trained vocabularies have none, but edited ones may.
        self.out_of_order = {
            part for *parts, rank in merges for part in parts if part > rank
        }

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NONE`` if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def encode(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        compiled_pattern = regex.compile(pattern)

        def encode_strings(strings: pa.Array) -> pa.ListArray:
            word_counts = []

            def split_and_count(string: str) -> list[str]:
                word_counts.append(len(words := _pretokenize(compiled_pattern, string)))
                return words

            matches = chain.from_iterable(
                map(split_and_count, strings.to_numpy(zero_copy_only=False))
            )
            word_indices, words = numbered(pa.array(matches, pa.large_string()))
            return join_lists(
                self._encode_words(words).take(word_indices),
                lengths_to_offsets(word_counts),
            )

        return (
            encode_by_spans(texts, encode_strings)
            if pattern == BYTE_LEVEL_PATTERN
            else encode_strings(texts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. A word in the vocabulary maps directly to its id, even if merges would not produce it."""
        token_ids = pc.index_in(words.cast(pa.large_binary()), self.tokens)
        single_token_lists = unflatten_lists(
            token_ids.fill_null(0).to_numpy(), np.arange(len(words) + 1)
        )
        return pc.if_else(
            token_ids.is_valid(), single_token_lists, MergeReplay(self, words).run()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, byte_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, byte_offsets[offsets], binary=True)


@lru_cache(maxsize=1)
def _ranks(vocabulary: str) -> MergeRanks:
    return MergeRanks(vocabulary)


def _pretokenize(pattern: regex.Pattern, text: str) -> list[str]:
    """Return the pattern's matches in a text, following the Unicode version used by the tokenizer libraries.

    Those libraries do not recognize letters added in later versions, so these are masked with a noncharacter first.
    """
    masked = text if text.isascii() else _mask_unassigned(text)
    if masked == text and not pattern.groups:
        return pattern.findall(text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Find the token pair that merges into ``token``. Rank files omit the pair, but it is the same in every word."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        adjacent_pairs = map(b"".join, pairwise(parts))
        merges = [
            (ranks[pair], i) for i, pair in enumerate(adjacent_pairs) if pair in ranks
        ]
        if not merges:
            return None
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class MergeReplay:
    """Words stored as a linked list of tokens, each at the position of its first byte, with an inverted pair index.

    The index maps each merge rank to the positions of its pair's left token. Stale entries are not removed eagerly;
    ``_due`` identifies the ones that are still valid.
    """

    def __init__(self, ranks: MergeRanks, words: pa.Array):
        data, self._offsets = flatten_bytes(words)
        positions = np.arange(len(data), dtype=np.int32)
        is_nonempty = np.diff(self._offsets) > 0
        self._ranks = ranks
        self._tokens = ranks.byte_ids[data]
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._offsets[:-1][is_nonempty]] = self._after[
            self._offsets[1:][is_nonempty] - 1
        ] = _NONE
        self._due = np.full(len(data), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting_ranks: list[int] = []
        for chunk in np.array_split(positions, len(positions) // 250_000 + 1):
            self._index_pairs(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids for each word."""
        while self._waiting_ranks:
            rank = heapq.heappop(self._waiting_ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._due[positions] == rank])
            if len(positions):
                self._merge(rank, self._leftmost(rank, positions))
        has_token = self._tokens != _NONE
        return unflatten_lists(
            self._tokens[has_token],
            lengths_to_offsets(sum_segments(has_token, self._offsets)),
        )

    def _leftmost(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the positions that can be merged in one batch with the same result as merging left to right."""
        if rank in self._ranks.out_of_order:
            self._enter(rank, positions)
            return positions[
                find_run_starts(np.searchsorted(self._offsets, positions, "right"))
            ]
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions], self._after[positions] = rank, next_positions
        self._tokens[right_positions] = self._due[right_positions] = self._due[
            positions
        ] = _NONE
        self._before[next_positions[next_positions != _NONE]] = positions[
            next_positions != _NONE
        ]
        prev_positions = self._before[positions]
        has_unmerged_prev = (prev_positions != _NONE) & (
            prev_positions != np.append(_NONE, positions[:-1])
        )
        self._index_pairs(np.append(prev_positions[has_unmerged_prev], positions))

    def _index_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self._after[positions] != _NONE]
        self._due[positions] = ranks = self._ranks.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        positions = positions[ranks != _NONE]
        ranks = ranks[ranks != _NONE]
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            self._enter(rank, positions[start:stop])

    def _enter(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._index:
            self._index[rank] = []
            heapq.heappush(self._waiting_ranks, rank)
        self._index[rank].append(positions)
