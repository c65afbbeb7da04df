import random
from collections import Counter

import pyarrow as pa
import pytest

from custlake.llm import quality
from custlake.llm.quality import (
    RULES,
    Measures,
    rank_rules_greedily,
    judge,
    filter_by_quality,
    order_rules,
)
from tests.helpers import bag, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    generate_edge_case_texts,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GOOD_WORDS = generate_words(1, 100)
# Each text is constructed to violate one quality rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(GOOD_WORDS[:49]),
    "repeats_words": " ".join(GOOD_WORDS + GOOD_WORDS[:34]),
    "repeats_lines": " ".join(GOOD_WORDS) + "\nmenu" * 4,
    "many_symbols": " ".join(GOOD_WORDS) + "#" * 11,
    "odd_word_length": " ".join(word * 3 for word in GOOD_WORDS),
    "few_letters": " ".join([*GOOD_WORDS, *map(str, range(100, 126))]),
    "shouts": " ".join(GOOD_WORDS).upper(),
}
BORDERLINE_PASSING_TEXTS = [
    " ".join(GOOD_WORDS[:50]),
    " ".join(GOOD_WORDS[:75] + GOOD_WORDS[:25]),
    " ".join(GOOD_WORDS) + "#" * 10 + "\nmenu" * 3,
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force():
    rng = random.Random(1)
    texts = generate_edge_case_texts(500) + [
        "".join(rng.choices("ab# \n\r", k=60)) for _ in range(500)
    ]
    metrics = Measures.of(pa.array(texts))
    assert list(zip(*[getattr(metrics, name) for name in METRIC_COLUMNS])) == list(
        map(brute_force, texts)
    )


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_rule_threshold_boundaries(spark, rules):
    verdicts_df = judge(
        documents(
            spark,
            list(enumerate([*LOW_QUALITY_TEXTS.values(), *BORDERLINE_PASSING_TEXTS])),
        ),
        rules,
    )
    expected = [(text, False, name) for name, text in LOW_QUALITY_TEXTS.items()] + [
        (text, True, None) for text in BORDERLINE_PASSING_TEXTS
    ]
    assert bag(verdicts_df, "text", "kept", "rejected_by") == Counter(expected)


def test_rules_short_circuit_after_first_rejection(spark):
    def fussy(text):
        assert (text.n_words >= 50).all()
        return text.n_words > 50

    docs_df = documents(
        spark,
        [
            (1, "short"),
            (2, BORDERLINE_PASSING_TEXTS[0]),
            (3, BORDERLINE_PASSING_TEXTS[1]),
        ],
    )
    assert set(
        bag(judge(docs_df, [quality.too_short, fussy]), "doc_id", "rejected_by")
    ) == {
        (1, "too_short"),
        (2, None),
        (3, "fussy"),
    }


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    costs = {"idle": 1, "shadowed": 2, "dear": 10, "cheap": 2}
    outcomes = {
        frozenset(["cheap", "shadowed"]): 30,
        frozenset(["cheap"]): 1,
        frozenset(["dear"]): 50,
        frozenset(): 9,
    }
    assert rank_rules_greedily(costs, outcomes) == ["cheap", "dear", "idle", "shadowed"]


def test_sampling_orders_most_selective_rule_first(spark):
    ordered_rules = order_rules(
        documents(
            spark, [(doc_id, LOW_QUALITY_TEXTS["shouts"]) for doc_id in range(200)]
        ),
        sample_size=50,
    )
    assert ordered_rules[0] is quality.shouts and set(ordered_rules) == set(RULES)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_and_empty_tables(spark, rows):
    docs_df = documents(spark, rows, "kept", "n_words", "broken")
    assert bag(judge(docs_df, report=METRIC_COLUMNS), *METRIC_COLUMNS) == Counter(
        brute_force(text) for _, text in rows
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "doc_id") == ([5] if rows else [])
