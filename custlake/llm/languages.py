"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and store one bit per language in
each slot, so a few lookups and a bitwise AND return all languages that contain an n-gram. Counting the set bits per
language gives its hit count for a text. Fuller filters produce more false positives, so hit rates are corrected for
this before languages are compared.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    shiftright,
    struct,
    when,
)

from custlake.llm.arrays import numbered, sum_segments, mix64
from custlake.llm.tasks import MEGABYTE, count_by_label, store, with_computed_columns
from custlake.llm.words import Words, encode_code_points

log = logging.getLogger(__name__)

UNDETERMINED = "und"
NGRAM_LENGTHS = range(2, 5)
NUM_HASH_PROBES = 3
# Filters are sized for the language with the most n-grams. Their total size is capped because they are broadcast.
MAX_FILTER_BYTES = 32 * MEGABYTE
MIN_SLOTS, SLOTS_PER_NGRAM = 1 << 21, 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``i`` uses bit ``i % 8`` of each byte in ``slices[i // 8]``.

    Its false positive rate is ``false_positive_rates[i]``.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        words = Words(texts)
        word_indices, vocabulary = words.numbered
        code_points, offsets = encode_code_points(vocabulary)
        hits = np.zeros((len(self.languages), len(vocabulary)), np.int32)
        totals = np.zeros(len(vocabulary), np.int64)
        for starts, ngrams in _hash_ngrams(code_points):
            ngram_offsets = np.searchsorted(starts, offsets)
            slots = _slots(ngrams >> 32, ngrams & 0xFFFFFFFF, self.slices.shape[1])
            masks = np.bitwise_and.reduce(
                [self.slices.take(slot, axis=1) for slot in slots]
            )
            totals += np.diff(ngram_offsets)
            for lang_index, hit_counts in enumerate(hits):
                hit_counts += sum_segments(
                    _get_language_bits(masks, lang_index), ngram_offsets
                )
        hit_counts = np.array(
            [sum_segments(word_hits[word_indices], words.first) for word_hits in hits]
        )
        hit_rates = hit_counts / np.maximum(
            sum_segments(totals[word_indices], words.first), 1
        )
        fp_rates = self.false_positive_rates[:, None]
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring language and its score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL"))
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores.max(axis=0) * has_letter,
        )


def fit_language_filters(
    docs: DataFrame,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.3,
    max_slots: int = MAX_FILTER_BYTES,
) -> LanguageFilters:
    """Build the filters from all texts with a ``lang`` label. Duplicate rows are counted; null texts are ignored.

    An n-gram, however rare, is added to a language if its frequency there is at least ``min_ratio`` times its highest
    frequency in any language. Without this threshold, quotations and mislabelled texts would add every n-gram to every
    language. A saturated filter would match everything, so a language with too many n-grams for the maximum filter
    size keeps only those at or above ``min_frequency``, and a warning is logged.
    """
    partial_counts = count_by_label(
        docs, "lang", _count_ngrams, "ngram long, count long"
    )
    counts = store(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count")),
        "ngrams",
    ).read()
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"), count("*").alias("ngrams"))
        .collect()
    )
    ranked = [
        (*row, bit)
        for bit, row in enumerate(
            sorted(totals, key=lambda row: (-row.total, row.lang))
        )
    ]
    num_slices = max(-(-len(ranked) // 8), 1)
    target_slots = max(
        [
            MIN_SLOTS,
            *[1 << (SLOTS_PER_NGRAM * row.ngrams - 1).bit_length() for row in totals],
        ]
    )
    num_slots = 1 << (
        min(
            target_slots, max(max_slots, 8), MAX_FILTER_BYTES // num_slices
        ).bit_length()
        - 1
    )
    saturated_langs = sorted(
        row.lang for row in totals if row.ngrams * NUM_HASH_PROBES > num_slots
    )
    if saturated_langs:
        log.warning(
            "%d slots are too few for %s: n-grams rarer than %g are left out",
            num_slots,
            saturated_langs,
            min_frequency,
        )

    lang_stats = docs.sparkSession.createDataFrame(
        ranked, "lang string, total long, ngrams long, bit long"
    )
    frequency = col("count") / col("total")
    frequency_floor = when(col("lang").isin(saturated_langs), min_frequency)
    threshold = greatest(
        F.max(frequency).over(Window.partitionBy("ngram")) * min_ratio, frequency_floor
    )
    selected_ngrams = (
        counts.join(broadcast(lang_stats), "lang")
        .withColumn("needed", threshold)
        .filter(frequency >= col("needed"))
    )
    probes = _slots(shiftright("ngram", 32), col("ngram") % (1 << 32), num_slots)
    positions = selected_ngrams.withColumn("slot", explode(array(probes))).select(
        ((shiftright("bit", 3) * num_slots + col("slot")) * 8 + col("bit") % 8).alias(
            "position"
        )
    )
    bitmask = expr("shiftleft(1L, int(position % 64))")
    cells = (
        positions.groupBy(shiftright("position", 6).alias("cell"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )

    bitset = np.zeros(num_slices * num_slots // 8, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    slices = bitset.view(np.uint8).reshape(num_slices, num_slots)
    fp_rates = np.array(
        [
            _get_language_bits(slices, lang_index).mean() ** NUM_HASH_PROBES
            for lang_index in range(len(ranked))
        ]
    )
    return LanguageFilters(tuple(language for language, *_ in ranked), slices, fp_rates)


def detect_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the fraction of the full text's n-grams it contains.

    Ties go to the language with the most training text. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the filters contain no languages. No shuffle is required.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return with_computed_columns(
        docs,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows, unchanged, for which :func:`detect_languages` predicts a language scoring at least ``min_score``.

    If the filters contain no languages, only texts without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = detect_languages(
        docs.select("text", struct("*").alias("row")), filters
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per length, the start offsets and 63-bit hashes of n-grams within a run of letters and its delimiters."""
    hashes = code_points.astype(np.uint64)
    can_extend = np.ones(len(code_points), bool)
    for length in range(2, NGRAM_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[:-1] + 1) * np.uint64(0x9E3779B97F4A7C15) + last_chars
        is_valid = can_extend[:-1]
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(
                is_valid if length > 2 else code_points[:-1] | last_chars
            )
            yield starts, (mix64(hashes[starts]) >> 1).view(np.int64)
        can_extend = is_valid & (last_chars != 0)


def _count_ngrams(texts: pa.Array) -> pa.Table:
    word_indices, vocabulary = Words(texts).numbered
    code_points, offsets = encode_code_points(vocabulary)
    starts, ngrams = map(np.concatenate, zip(*_hash_ngrams(code_points)))
    ngram_indices, unique_ngrams = numbered(ngrams)
    weights = np.repeat(np.bincount(word_indices), np.diff(offsets))[starts]
    return pa.table(
        {
            "ngram": unique_ngrams,
            "count": np.bincount(ngram_indices, weights).astype(np.int64),
        }
    )


def _slots(hash_high, hash_low, num_slots: int) -> list:
    """Compute probe slots by double hashing from the two halves of a hash. Accepts Spark columns or NumPy arrays."""
    return [
        (hash_high + probe * (2 * hash_low + 1)) % num_slots
        for probe in range(NUM_HASH_PROBES)
    ]


def _get_language_bits(slices: np.ndarray, lang_index: int) -> np.ndarray:
    return slices[lang_index // 8] >> (lang_index % 8) & 1
