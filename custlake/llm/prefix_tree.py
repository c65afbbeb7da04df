"""Exact Jaccard similarity join over a bounded number of sets, using a prefix tree.

Build-side sets are stored in a path-compressed trie, with their elements in one global order. Probe sets traverse the
trie as a batch, each tracking its running overlap, so the overlap with a shared prefix is computed once for the whole
subtree. A probe is pruned from a subtree as soon as its remaining elements cannot bring it up to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np


@dataclass(slots=True)
class Node:
    """A trie node: its incoming edge label, the sets that end at it, and the min and max set size in its subtree."""

    label: np.ndarray
    smallest: int
    largest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, Node] = field(default_factory=dict)

    def insert(self, set_idx: int, elements: np.ndarray) -> None:
        node, size = self, len(elements)
        while len(elements):
            node = node.children.setdefault(
                int(elements[0]), Node(elements, size, size)
            )
            length = min(len(node.label), len(elements))
            prefix_len = int(
                np.argmin(np.append(node.label[:length] == elements[:length], False))
            )
            if prefix_len < len(node.label):
                child = Node(
                    node.label[prefix_len:],
                    node.smallest,
                    node.largest,
                    node.ending,
                    node.children,
                )
                node.label, node.ending, node.children = (
                    node.label[:prefix_len],
                    [],
                    {int(child.label[0]): child},
                )
            node.smallest, node.largest = min(node.smallest, size), max(
                node.largest, size
            )
            elements = elements[prefix_len:]
        node.ending.append(set_idx)


class SetIndex:
    """A bitset index for vectorized queries over many sets. Each set is identified by its position in the input."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        """Index the sorted, non-empty slices of ``values`` delimited by ``offsets``, encoding elements as ranks."""
        self.values, ranks = np.unique(values, return_inverse=True)
        self.elements = np.split(ranks, offsets[1:-1])
        self.sizes = np.diff(offsets)
        self._ends = offsets[1:]
        self._members = np.repeat(np.arange(len(self.sizes)), self.sizes) << 32 | ranks
        self._bits = np.zeros((len(self.sizes), len(self.values) // 64 + 1), np.uint64)
        for set_idx, elements in enumerate(self.elements):
            word_indices, bits = _to_bitset(elements)
            self._bits[set_idx, word_indices] = bits

    def overlap(self, probes: np.ndarray, elements: np.ndarray) -> np.ndarray:
        word_indices, bits = _to_bitset(elements)
        return np.bitwise_count(self._bits[probes[:, None], word_indices] & bits).sum(
            axis=1, dtype=np.int64
        )

    def first_common(self, probes: np.ndarray, set_idx: int) -> np.ndarray:
        """Return the smallest element each probe shares with set ``set_idx``. Assumes a non-empty intersection."""
        word_indices, bits = _to_bitset(self.elements[set_idx])
        intersection = self._bits[probes[:, None], word_indices] & bits
        first_nonzero = np.argmax(intersection != 0, axis=1)
        words = intersection[np.arange(len(probes)), first_nonzero]
        return 64 * word_indices[first_nonzero] + np.bitwise_count(~words & (words - 1))

    def remaining(self, probes: np.ndarray, element: int) -> np.ndarray:
        """Count the elements of each probe that are greater than or equal to ``element``."""
        return self._ends[probes] - np.searchsorted(
            self._members, probes << 32 | element
        )


def _to_bitset(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word_indices = elements >> 6
    starts = np.flatnonzero(np.append(True, word_indices[1:] != word_indices[:-1]))
    return word_indices[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (elements & 63).view(np.uint64), starts
    )


def find_similar_sets(
    sets: SetIndex,
    build_indices: np.ndarray,
    probe_indices: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each build-side set's index with the probes whose Jaccard similarity to it is at least ``threshold``."""
    root = Node(np.empty(0), 0, 0)
    for set_idx in build_indices.tolist():
        root.insert(set_idx, sets.elements[set_idx])

    def meets_threshold(
        overlaps: np.ndarray, probes: np.ndarray, size: int | np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sets.sizes[probes] + size - overlaps) * threshold.numerator
        )

    stack = [(root, 0, probe_indices, np.zeros(len(probe_indices), np.int64))]
    while stack:
        node, depth, probes, overlaps = stack.pop()
        for set_idx in node.ending:
            yield set_idx, probes[meets_threshold(overlaps, probes, depth)]
        for element, child in node.children.items():
            max_gain = np.minimum(
                sets.remaining(probes, element), child.largest - depth
            )
            can_match = meets_threshold(
                overlaps + max_gain,
                probes,
                np.maximum(depth + max_gain, child.smallest),
            )
            if can_match.any():
                child_probes = probes[can_match]
                child_overlaps = overlaps[can_match] + sets.overlap(
                    child_probes, child.label
                )
                stack.append(
                    (child, depth + len(child.label), child_probes, child_overlaps)
                )
