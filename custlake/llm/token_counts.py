"""Compute exact token counts without materializing tokens.

Texts are split into fixed-length chunks, regardless of token boundaries. The compiled tokenizer runs over thousands of
chunks at once, giving each chunk a map from entry state to exit state and token count. A parallel prefix scan composes
the maps to get the cumulative count at the end of every chunk. One long text is as fast as many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custlake.llm.arrays import lengths_to_offsets, sum_segments
from custlake.llm.encoding import read_vocabulary
from custlake.llm.tasks import with_computed_columns
from custlake.llm.transducer import END_MARKER, State, Transducer

CHUNKS_PER_SCAN = 8192
# Number of preceding characters used to predict a chunk's entry state.
WARMUP_LENGTH = 12
# A worker clears its cache of compiled states above this size, which bounds its memory use.
KEPT_STATES = 200_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_length: int = 128
) -> DataFrame:
    """Add ``n_tokens``: the number of tokens that a byte-level BPE tokenizer produces for the full text.

    No special tokens are added; one that appears literally in a text counts as a single token. Null or empty texts have
    zero tokens. Rows are counted independently, so duplicates are preserved and no shuffle is required.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    return with_computed_columns(
        docs,
        lambda texts: [
            count_block_tokens(_get_transducer(vocabulary), texts, chunk_length)
        ],
        "n_tokens long",
    )


@lru_cache(maxsize=1)
def _get_transducer(vocabulary: str) -> Transducer:
    return Transducer(vocabulary)


def count_block_tokens(
    transducer: Transducer, texts: pa.Array, chunk_length: int
) -> np.ndarray:
    """Return the token count of each text. Texts are padded with end markers so that no chunk spans two texts."""
    padded = [
        text + END_MARKER * (chunk_length - len(text) % chunk_length)
        for text in texts.to_pylist()
    ]
    chunks = (
        np.array(["".join(padded)])
        .view(np.uint32)[: sum(map(len, padded))]
        .reshape(-1, chunk_length)
    )
    counts = np.zeros(len(chunks), np.int64)
    state = State()
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        if len(transducer.states) > KEPT_STATES:
            transducer.forget()
        chunk_slice = slice(start, start + CHUNKS_PER_SCAN)
        exits, cumulative_counts = compose_prefixes(
            *_build_state_maps(
                transducer, chunks[chunk_slice], transducer.number(state)
            )
        )
        counts[chunk_slice], state = (
            np.diff(cumulative_counts[:, 0], prepend=0),
            transducer.states[exits[-1, 0]],
        )
    return sum_segments(
        counts, lengths_to_offsets([len(text) // chunk_length for text in padded])
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' exit states and token counts, with one row per chunk and one column per entry state.

    Each map is seeded with the chunk's predicted entry state, then extended until it covers every exit of the previous
    chunk. Exits are column indices into the next row, except in the last row, where they are state ids.
    """
    predicted_states, _ = transducer.run(
        np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -WARMUP_LENGTH:]
    )
    # Entries and exits pack the chunk index into the high 32 bits and the state id into the low 32 bits.
    pending = np.arange(len(chunks)) << 32 | np.append(initial_state, predicted_states)
    transitions = np.empty((3, 0), np.int64)
    while len(pending):
        rows, states = np.divmod(pending, 1 << 32)
        states, counts = transducer.run(states, chunks[rows])
        exits = (rows + 1) << 32 | states
        transitions = np.hstack([transitions, [pending, exits, counts]])
        pending = np.setdiff1d(exits[rows + 1 < len(chunks)], transitions[0])

    entries, exits, counts = transitions[:, np.argsort(transitions[0])]
    rows = entries >> 32
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    has_next_chunk = rows + 1 < len(chunks)
    exits[has_next_chunk] = columns[np.searchsorted(entries, exits[has_next_chunk])]
    maps = np.zeros((2, len(chunks), columns.max() + 1), np.int64)
    maps[:, rows, columns] = exits % (1 << 32), counts
    return maps[0], maps[1]


def compose_prefixes(
    exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each row's map with all preceding maps in place, using a Hillis-Steele inclusive scan."""
    stride = 1
    while stride < len(exits):
        previous_exits = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], previous_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], previous_exits, axis=1)
        stride *= 2
    return exits, counts
