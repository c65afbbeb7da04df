"""Substring deduplication: remove from each document the passages that also occur in an earlier document.

Only candidate repeats can fall under a deep node of the suffix tree. Documents are therefore first reduced to candidate
passages, and identical passages are deduplicated, with the lowest ``doc_id`` as owner, which keeps heavily duplicated
text cheap. A suffix tree over the distinct passages then finds the parts that also occur under an even lower id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    isnotnull,
    left,
    lit,
    sha2,
    unhex,
)

from custlake.config import quoted
from custlake.llm import suffix_trees
from custlake.llm.arrays import (
    flatten_lists,
    unflatten_bytes,
    lengths_to_offsets,
    ranges,
    sum_segments,
)
from custlake.llm.recurrence import POOL_BYTES, Windows, map_recurring_windows
from custlake.llm.tasks import row_hash, store, with_computed_columns
from custlake.llm.words import Words
from custlake.operators.naming import make_unique_column_name
from custlake.operators.skew import lookup_join

_PASSAGES_SCHEMA = "doc_id long, row_hash long, start long, stop long, words string"


def find_repeated_spans(
    docs: DataFrame,
    width: int = 50,
    pool_bytes: int = POOL_BYTES,
    group_words: int = suffix_trees.GROUP_WORDS,
) -> DataFrame:
    """Find the spans of each document covered by ``width``-word windows that also occur in a document with a lower id.

    Returns ``doc_id``, a ``row_hash`` that distinguishes different texts with the same id, and the span's ``start`` and
    ``stop`` as zero-based word offsets. Rows with the same id are not matched against each other. Null ids are ignored.
    """
    if width < 1:
        raise ValueError("a window must have at least one word")
    docs_with_id = docs.filter(isnotnull("doc_id"))
    candidates = map_recurring_windows(
        docs_with_id,
        width,
        lambda pool, windows: _extract_candidate_passages(pool, windows, width),
        _PASSAGES_SCHEMA,
        pool_bytes=pool_bytes,
    )
    passage_key = unhex(left(sha2("words", 256), lit(32)))
    occurrences = store(candidates.withColumn("passage", passage_key), "places").read()
    deduplicated = occurrences.groupBy("passage").agg(
        F.min("doc_id").alias("owner"), first("words").alias("words")
    )
    passages = store(deduplicated, "passages").read()
    repeats = suffix_trees.find_repeats(passages, width, group_words).toDF(
        "passage", "part_start", "part_stop"
    )

    with_owner = lookup_join(
        occurrences.drop("words").distinct(),
        passages.drop("words"),
        "passage",
        keys_like=occurrences,
    )
    duplicates = with_owner.filter(col("doc_id") > col("owner")).select(
        "doc_id", "row_hash", "start", "stop"
    )
    originals = with_owner.filter(col("doc_id") == col("owner")).join(
        repeats, "passage"
    )
    start = col("start")
    return duplicates.union(
        originals.select(
            "doc_id", "row_hash", start + col("part_start"), start + col("part_stop")
        )
    )


def remove_repeated_spans(
    docs: DataFrame,
    width: int = 50,
    counts: tuple[str, str] | None = ("n_words", "n_removed"),
    **size_options: int,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``.

    ``counts`` names the columns added for the original and removed word counts. All rows are preserved. Spans are
    computed on the input, so the first occurrence of a passage is always kept. Each removed word is dropped with its
    trailing whitespace; all other text is unchanged, and a null text stays null.
    """
    grouped_spans = find_repeated_spans(docs, width, **size_options).groupBy(
        "doc_id", "row_hash"
    )
    temp_cols = [
        make_unique_column_name(docs, name)
        for name in ("row_hash", "bounds", "cut", "words_before", "words_removed")
    ]
    hash_col, bounds_col, cleaned_col, n_words_col, n_removed_col = temp_cols
    spans_by_row = grouped_spans.agg(
        flatten(collect_list(array("start", "stop")))
    ).toDF("doc_id", hash_col, bounds_col)
    keyed = docs.withColumn(hash_col, row_hash())
    with_spans = lookup_join(
        keyed,
        store(spans_by_row, "spans").read(),
        "doc_id",
        "left",
        also_on=[hash_col],
        keys_like=docs,
    )
    with_spans = with_spans.select(*map(quoted, docs.columns), bounds_col)
    result = with_computed_columns(
        with_spans,
        _remove_spans,
        f"{cleaned_col} string, {n_words_col} long, {n_removed_col} long",
        ["text", bounds_col],
    )
    count_cols = dict(zip(counts or (), map(col, (n_words_col, n_removed_col))))
    return result.withColumns(
        {"text": coalesce(cleaned_col, "text"), **count_cols}
    ).drop(*temp_cols)


def _extract_candidate_passages(
    pool: pa.Table, windows: Windows, width: int
) -> pa.Table:
    """Return one passage, with its words, for each run of consecutive windows that may recur."""
    words = windows.words
    starts = windows.starts[windows.recurs]
    rows = windows.rows[windows.recurs]
    is_run_start = (np.diff(starts, prepend=-2) > 1) | (np.diff(rows, prepend=-1) > 0)
    rows = rows[is_run_start]
    run_starts = starts[is_run_start]
    run_stops = starts[np.roll(is_run_start, -1)] + width
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(run_stops - run_starts),
        words.strings.take(ranges(run_starts, run_stops)),
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(rows),
            "row_hash": pool["row_hash"].take(rows),
            "start": run_starts - words.first[rows],
            "stop": run_stops - words.first[rows],
            "words": pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
                pa.string()
            ),
        }
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> list:
    """Return the texts with their spans removed (null if unchanged), and the original and removed word counts."""
    words = Words(texts)
    flat_bounds, offsets = flatten_lists(bounds)
    flat_bounds = flat_bounds + np.repeat(words.first[:-1], np.diff(offsets))
    is_removed = _build_coverage_mask(flat_bounds[::2], flat_bounds[1::2], len(words))
    removed_indices = np.flatnonzero(is_removed)
    next_word_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    text_ends = words.text_offsets[words.rows[removed_indices] + 1]
    keep_mask = ~_build_coverage_mask(
        words.starts[removed_indices],
        np.minimum(next_word_starts, text_ends),
        len(words.data),
    )
    cleaned_texts = unflatten_bytes(
        words.data[keep_mask],
        lengths_to_offsets(sum_segments(keep_mask, words.text_offsets)),
    )
    n_removed = sum_segments(is_removed, words.first)
    return [pc.if_else(n_removed > 0, cleaned_texts, None), words.counts, n_removed]


def _build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
