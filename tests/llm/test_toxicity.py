import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from custlake.llm.toxicity import fit_toxicity_model, score
from tests.helpers import table, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ["grubwit", "Snorklehead!", "blatherskite"]


def generate_comment(seed, insults=()):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiomnpd", k=rng.randint(1, 6))) for _ in range(100)]
    for insult in insults:
        words.insert(rng.randrange(100), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, generate_comment(doc_id, [INSULTS[doc_id % 3]] * 3))
        for doc_id in range(60)
    ]
    # "go rot" is toxic only as a bigram: each word is equally frequent in non-toxic texts.
    rows += [
        (doc_id, generate_comment(doc_id, ["go rot"] * 3)) for doc_id in range(60, 100)
    ]
    rows += [
        (doc_id, generate_comment(doc_id, ["go", "rot"] * 3 * (doc_id % 5 < 2)))
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in rows]
    edge_case_labels = [(0, 1), (1, 0), (150, None), (None, 1), (9999, 1), (400, 0)]
    return documents(spark, [*rows, rows[0], (400, None)], "toxic", "sketch"), table(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def score_texts(model, *texts):
    return model.judge(pa.array(texts))[-1]


def test_classifies_unseen_texts(model):
    assert (
        score_texts(
            model, *[generate_comment(seed, INSULTS) for seed in range(1000, 1050)]
        ).min()
        > 0.5
    )
    assert (
        score_texts(
            model, *[generate_comment(seed) for seed in range(1000, 1050)]
        ).max()
        < 0.5
    )


def test_word_order_affects_score(model):
    bigram_score, reversed_score = score_texts(
        model,
        generate_comment(1000, ["go rot"] * 3),
        generate_comment(1000, ["rot go"] * 3),
    )
    assert bigram_score > 0.5 > reversed_score


def test_scores_do_not_grow_with_length(model):
    text = generate_comment(1000, INSULTS[:1])
    single_score, repeated_score = score_texts(model, text, " ".join([text] * 50))
    assert single_score == pytest.approx(repeated_score, abs=0.02)


def test_both_language_models_are_valid_distributions_in_every_context(model):
    piece_ids = np.arange(len(model.pieces) + 1)
    for context in {0, len(model.pieces), *(model.bigrams.to_numpy() >> 32)}:
        probabilities = model.probabilities(np.full(len(piece_ids), context), piece_ids)
        assert probabilities.min() > 0
        assert probabilities.sum(axis=1) == pytest.approx(1)


def test_size_limited_model_retains_most_informative_ngrams(training):
    small_model = fit_toxicity_model(*training, max_examples=80, max_ngrams=10)
    assert len(small_model.bigrams) <= 10 and len(small_model.pieces) <= 30
    toxic_score, non_toxic_score = score_texts(
        small_model, generate_comment(1000, INSULTS), generate_comment(1000)
    )
    assert toxic_score > 0.5 > non_toxic_score


def train_toxicity_model(spark, toxic_texts, non_toxic_texts):
    rows = list(enumerate([*toxic_texts, *non_toxic_texts]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    return fit_toxicity_model(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )


def test_partially_overlapping_examples_are_not_deduplicated(spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    texts = [
        " ".join(words[:50] + words[start : start + 30])
        for start in range(50, 1250, 30)
    ]
    # The vocabulary has one piece per word, plus a start-of-text marker.
    assert len(train_toxicity_model(spark, texts[:20], texts[20:]).pieces) in (
        1250,
        1251,
    )


def test_retains_all_informative_ngrams(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=4)][
        :120_000
    ]

    def build_shuffled_text(class_words, seed):
        chunks = [
            " ".join(class_words[start : start + 10])
            for start in range(0, len(class_words), 10)
        ]
        return " ".join(random.Random(seed).sample(chunks, len(chunks)))

    large_model = train_toxicity_model(
        spark,
        *[
            [build_shuffled_text(class_words, seed) for seed in range(3)]
            for class_words in (words[::2], words[1::2])
        ],
    )
    assert len(large_model.pieces) >= 120_000 and len(large_model.bigrams) >= 108_000


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = values(
        score(documents(spark, EDGE_CASE_ROWS, "score", "toxic_likelihood"), model),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert 0 < min(scores) and max(scores) < 0.5


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, table(spark, LABELS_SCHEMA, []))
    assert score(empty_df, model).count() == 0
    assert score_texts(model, "", INSULTS[0]).max() < 0.5
