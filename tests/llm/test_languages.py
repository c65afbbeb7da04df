import random

import numpy as np
import pyarrow as pa
import pytest

from custlake.llm.languages import (
    detect_languages,
    filter_known_languages,
    fit_language_filters,
)
from tests.helpers import bag, table, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents

SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = [f"language {number}" for number in range(11)]


def generate_text(language, seed, length=60):
    """Generate text in a synthetic language with 30 syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyzäéñж", k=3))
        for _ in range(30)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(length)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(40)
    ]
    mislabelled_rows = [
        (99, generate_text(language, 99), LANGUAGES[0]) for language in LANGUAGES
    ]
    return table(
        spark,
        SCHEMA,
        [*rows, *mislabelled_rows, (None, None, "silent"), (1, "no label", None)],
    )


@pytest.fixture(scope="module")
def filters(examples):
    return fit_language_filters(examples)


def test_classifies_unseen_texts_in_more_than_eight_languages(filters):
    predicted, scores = filters.predict(
        pa.array([generate_text(language, 1000, 10).upper() for language in LANGUAGES])
    )
    assert sorted(filters.languages) == sorted(LANGUAGES)
    assert predicted.tolist() == LANGUAGES
    assert scores.min() > 0.8


def test_scores_are_corrected_for_false_positives(examples):
    saturated_filters = fit_language_filters(examples, max_slots=4096)
    assert saturated_filters.false_positive_rates.min() > 0.4
    assert (
        saturated_filters.shares(
            pa.array([" ".join(generate_text(f"unknown {n}", n) for n in range(100))])
        ).max()
        < 0.25
    )
    assert (
        saturated_filters.predict(
            pa.array([generate_text(language, 1000) for language in LANGUAGES])
        )[0].tolist()
        == LANGUAGES
    )


def test_learns_rare_ngrams_from_large_alphabet(spark):
    # Both texts are synthetic. The rare n-grams exceed the capacity of the smallest filter.
    rare_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x9FA0), k=300_000))
    )
    fitted_filters = fit_language_filters(
        table(
            spark, SCHEMA, [(1, "common " * 50_000, "large"), (2, rare_text, "large")]
        )
    )
    assert fitted_filters.predict(pa.array([rare_text]))[1].tolist() == [1]
    assert fitted_filters.false_positive_rates.max() < 0.01


def test_detect_languages_handles_edge_case_rows(spark, filters):
    result = detect_languages(
        documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3 ́")], "lang_pred", "score"),
        filters,
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_unknown_script_tie_resolves_to_most_frequent_language(filters):
    assert np.array_equal(
        filters.predict(pa.array(["中文"])), np.array([[LANGUAGES[0]], [0.0]], object)
    )


def test_keeps_only_texts_in_known_languages(spark, filters):
    rows = [
        (1, generate_text(LANGUAGES[3], 1000)),
        (2, generate_text("unknown", 1)),
        (3, "42"),
        (4, None),
    ]
    docs = documents(spark, rows, "score", "row")
    filtered_docs = filter_known_languages(docs, filters)
    assert filtered_docs.dtypes == docs.dtypes
    assert values(filtered_docs, "doc_id") == [1]


def test_handles_empty_training_set(spark):
    empty_df = table(spark, SCHEMA, [])
    docs = documents(spark, [(1, "words"), (2, "42")])
    filters = fit_language_filters(empty_df)
    assert detect_languages(empty_df, filters).count() == 0
    assert bag(detect_languages(docs, filters), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert values(filter_known_languages(docs, filters), "doc_id") == [1]
