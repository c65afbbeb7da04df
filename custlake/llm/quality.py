"""Heuristic quality filters with short-circuit evaluation.

A document is rejected by the first rule it fails, and the metrics needed by later rules are never computed for it.
Rule order affects the cost but not which documents pass. It is chosen by profiling a sample, so that cheap, highly
selective rules run first.

A rule maps :class:`Measures` to a boolean mask that is true for rejected texts. Most thresholds follow Rae et al.,
"Scaling Language Models".
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from custlake.llm.arrays import (
    flatten_lists,
    unflatten_lists,
    numbered,
    lengths_to_offsets,
    sum_segments,
)
from custlake.llm.tasks import with_computed_columns
from custlake.llm.words import Words
from custlake.operators.naming import make_unique_column_name

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


class Measures:
    """Per-text metrics for a block of texts, computed lazily and cached."""

    def __init__(self, vocabulary: pa.Array, **columns: np.ndarray | pa.Array):
        """``columns`` holds the ``texts``, their ``words`` as vocabulary indices, and any precomputed metrics."""
        self.vocabulary = vocabulary
        vars(self).update(columns)

    @classmethod
    def of(cls, texts: pa.Array) -> Measures:
        tokenized = Words(texts)
        word_ids, vocabulary = tokenized.numbered
        return cls(
            vocabulary,
            texts=texts,
            words=unflatten_lists(word_ids, tokenized.first),
            n_words=tokenized.counts,
        )

    def only(self, mask: np.ndarray) -> Measures:
        """Return the texts selected by ``mask``, preserving any metrics already computed."""
        columns = {
            name: values for name, values in vars(self).items() if name != "vocabulary"
        }
        row_indices = np.flatnonzero(mask)
        return Measures(
            self.vocabulary,
            **{name: values.take(row_indices) for name, values in columns.items()},
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in Unicode code points."""
        return self._over_words(pc.utf8_length)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return (
            pc.count_substring_regex(self.texts, f"[{SYMBOLS}]")
            .to_numpy()
            .astype(np.int64)
        )

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        return self._over_words(pc.utf8_is_upper)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing at least one letter."""
        return self._over_words(lambda words: pc.match_substring_regex(words, r"\pL"))

    @cached_property
    def lines(self) -> pa.Array:
        """Non-blank lines, dictionary-encoded so that identical lines share an id."""
        split = pc.split_pattern(self.texts, "\n")
        lines = split.flatten()
        is_non_blank = np.array(pc.match_substring_regex(lines, r"[^ \t-\r]"))
        counts = sum_segments(
            is_non_blank, lengths_to_offsets(split.value_lengths().to_numpy())
        )
        return unflatten_lists(
            numbered(lines)[0][is_non_blank], lengths_to_offsets(counts)
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self.lines.value_lengths().to_numpy().astype(np.int64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line in the same text."""
        distinct = pc.unique(
            _rows_of(self.lines) << 32 | flatten_lists(self.lines)[0]
        ).to_numpy()
        return self.n_lines - np.bincount(distinct >> 32, minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by n-grams that repeat within the text, including their first occurrence."""
        (word_ids, offsets), row_indices = flatten_lists(self.words), _rows_of(
            self.words
        )
        end_row_indices = row_indices[REPEAT_WINDOW - 1 :]
        starts = np.flatnonzero(row_indices[: len(end_row_indices)] == end_row_indices)
        # Compare n-grams one word at a time, pruning each as soon as its prefix is unique within its text.
        group_ids = row_indices[starts]
        for step in range(REPEAT_WINDOW):
            group_ids, _ = numbered(group_ids << 32 | word_ids[starts + step])
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        covered = np.zeros(len(word_ids), bool)
        covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return sum_segments(covered, offsets)

    def _over_words(self, metric_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Sum a per-word metric over each text, evaluating it only once per distinct word."""
        word_ids, offsets = flatten_lists(self.words)
        is_used = np.bincount(word_ids, minlength=len(self.vocabulary)) > 0
        values = np.zeros(len(is_used), np.int64)
        values[is_used] = np.array(metric_fn(self.vocabulary.filter(is_used)))
        return sum_segments(values[word_ids], offsets)


def _rows_of(list_array: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(list_array).to_numpy()


Rule = Callable[[Measures], np.ndarray]


def too_short(text: Measures) -> np.ndarray:
    return text.n_words < 50


def repeats_words(text: Measures) -> np.ndarray:
    return 100 * text.n_repeat_words > 50 * text.n_words


def repeats_lines(text: Measures) -> np.ndarray:
    return 100 * text.n_dup_lines > 50 * text.n_lines


def many_symbols(text: Measures) -> np.ndarray:
    return 100 * text.n_symbols > 10 * text.n_words


def odd_word_length(text: Measures) -> np.ndarray:
    return (text.word_chars < 3 * text.n_words) | (text.word_chars > 10 * text.n_words)


def few_letters(text: Measures) -> np.ndarray:
    return 100 * text.n_letter_words < 80 * text.n_words


def shouts(text: Measures) -> np.ndarray:
    return 100 * text.n_upper_words > 60 * text.n_words


RULES = (
    too_short,
    repeats_words,
    repeats_lines,
    many_symbols,
    odd_word_length,
    few_letters,
    shouts,
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[Rule]:
    """Profile the rules on about ``sample_size`` documents and order them by rejections per unit of CPU time."""

    def profile_rules(texts: pa.Array) -> list:
        metrics = Measures.of(texts)
        failure_masks = []
        seconds = []
        for rule in rules:
            uncached_metrics = metrics.only(np.ones(len(texts), bool))
            start_time = time.thread_time()
            failure_masks.append(rule(uncached_metrics))
            seconds.append((time.thread_time() - start_time) / max(len(texts), 1))
        return [
            [np.flatnonzero(flags) for flags in np.transpose(failure_masks)],
            [seconds] * len(texts),
        ]

    if len(rules) < 2:
        return list(rules)
    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=1
    )
    profiled = with_computed_columns(
        sample, profile_rules, "broken array<long>, seconds array<double>"
    )
    total_seconds = [F.sum(col("seconds")[i]) for i in range(len(rules))]
    stats = profiled.groupBy("broken").agg(F.count("*"), array(total_seconds)).collect()
    costs = {
        rule: sum(seconds[i] for *_, seconds in stats) for i, rule in enumerate(rules)
    }
    return rank_rules_greedily(
        costs,
        {frozenset(rules[i] for i in failed): count for failed, count, _ in stats},
    )


def rank_rules_greedily(
    costs: Mapping[Rule, float], failure_counts: Mapping[frozenset[Rule], int]
) -> list[Rule]:
    """Repeatedly pick the rule that rejects the most remaining documents per unit cost, breaking ties by lowest cost.

    ``failure_counts`` maps each set of failed rules to its document count, so overlapping rules are not credited twice.
    """
    ranked: list[Rule] = []
    while remaining := [rule for rule in costs if rule not in ranked]:
        rejections = Counter()
        for failed_rules, count in failure_counts.items():
            if failed_rules.isdisjoint(ranked):
                rejections.update(dict.fromkeys(failed_rules, count))
        ranked.append(
            max(
                remaining,
                key=lambda rule: (
                    rejections[rule] / max(costs[rule], 1e-9),
                    -costs[rule],
                ),
            )
        )
    return ranked


def judge(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the name of the first failed rule) and the metrics listed in ``report``.

    Reported metrics are computed for every document. Null or blank text has 0 for all metrics and fails
    :func:`too_short`. Rows are evaluated independently, so duplicates are preserved and no shuffle is needed.
    """

    def evaluate_rules(texts: pa.Array) -> list:
        metrics = Measures.of(texts)
        reported = [getattr(metrics, name) for name in report]
        reasons = _find_first_failed_rule(metrics, rules)
        return [*reported, reasons.is_null(), reasons]

    schema_fields = [
        *[f"{name} long" for name in report],
        "kept boolean",
        "rejected_by string",
    ]
    return with_computed_columns(docs, evaluate_rules, ", ".join(schema_fields))


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Rules run in the order chosen by :func:`order_rules`."""
    ordered_rules = order_rules(docs, rules)
    passed_col = make_unique_column_name(docs, "kept")

    def passes_all_rules(texts: pa.Array) -> list[pa.Array]:
        return [_find_first_failed_rule(Measures.of(texts), ordered_rules).is_null()]

    return (
        with_computed_columns(docs, passes_all_rules, f"{passed_col} boolean")
        .filter(col(passed_col))
        .drop(passed_col)
    )


def _find_first_failed_rule(metrics: Measures, rules: Sequence[Rule]) -> pa.Array:
    reasons = np.full(len(metrics.texts), None)
    row_indices = np.arange(len(metrics.texts))
    for rule in rules:
        failed = rule(metrics)
        if failed.any():
            reasons[row_indices[failed]] = rule.__name__
            metrics = metrics.only(~failed)
            row_indices = row_indices[~failed]
    return pa.array(reasons, pa.string())
