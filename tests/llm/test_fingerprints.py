import math
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from custlake.llm import fingerprints
from custlake.llm.fingerprints import (
    format_signatures,
    build_lexicon,
    compute_signatures,
    signature_similarity,
)
from custlake.llm.tasks import store
from tests.helpers import bag, table, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words

# IDF range for terms that appear in 2 to 20 of the 200 documents.
BAND = (math.log(10), math.log(100))
TEXTS = [["the", "and", *generate_words(seed, 200)] for seed in range(200)]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(TEXTS)]
    )


@pytest.fixture(scope="module")
def lexicon(corpus):
    return build_lexicon(corpus, BAND)


def test_lexicon_contains_terms_in_inclusive_idf_range(spark, lexicon):
    doc_frequencies = Counter(word for words in TEXTS for word in set(words))
    expected = table(
        spark,
        "word string",
        [(word,) for word, count in doc_frequencies.items() if 2 <= count <= 20],
    )
    assert values(lexicon.terms, "term") == values(
        expected.select(xxhash64("word").alias("term")), "term"
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0]
    variants = [
        words,
        [word.upper() + "," for word in reversed(words[2:] * 2)] + ["unheardof"],
        words[:-4] + TEXTS[1][-4:],
        words[:150] + TEXTS[1][150:],
        TEXTS[1],
    ]
    signatures_df = compute_signatures(
        documents(spark, list(enumerate(map(" ".join, variants)))), lexicon
    )
    reference_signatures = lit(signatures_df.filter("doc_id = 0").first().signatures)
    similarity_df = signatures_df.sort("doc_id").select(
        signature_similarity("signatures", reference_signatures)
    )
    identical, reworded, small_edit, large_edit, unrelated = (
        similarity for (similarity,) in similarity_df.collect()
    )
    assert identical == reworded == 1
    assert 1 > small_edit > large_edit > unrelated == 0


def test_texts_with_few_lexicon_terms_match_only_their_duplicates(spark, lexicon):
    docs = documents(spark, EDGE_CASE_ROWS, "term", "kept", "signatures")
    signatures_df = compute_signatures(docs, lexicon, keep=("doc_id", "text", "term"))
    assert bag(signatures_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    pairs = set(
        bag(signatures_df, coalesce("text", lit("")), format_signatures("signatures"))
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({signature for _, signature in pairs})
    )


def similarity_to_first(spark, texts, lexicon=None):
    docs = documents(spark, list(enumerate(texts)))
    signatures_df = compute_signatures(docs, lexicon or build_lexicon(docs))
    reference_signatures = lit(signatures_df.filter("doc_id = 0").first().signatures)
    return [
        similarity
        for (similarity,) in signatures_df.sort("doc_id")
        .select(signature_similarity("signatures", reference_signatures))
        .collect()
    ]


def test_detects_near_duplicates_that_make_up_a_third_of_the_corpus(spark):
    words = generate_words(1000, 200)
    near_duplicates = [
        words[:i] + TEXTS[i][2 : 3 + i % 10] + words[i + 1 + i % 10 :]
        for i in range(98)
    ]
    texts = [
        " ".join(words),
        "\n ".join(words).upper(),
        *map(" ".join, [*near_duplicates, words[:100] + TEXTS[0][100:], *TEXTS]),
    ]
    similarities = similarity_to_first(spark, texts)
    assert similarities[:2] == [1, 1]
    assert min(similarities[2:100]) > 0.3
    assert similarities[100] > 0
    assert sum(similarities[101:]) < 0.01 * len(TEXTS)


def test_out_of_vocabulary_texts_match_their_near_duplicates(spark, lexicon):
    words, unrelated_words = (
        [f"x{word}" for word in generate_words(seed, 100)] for seed in (1, 2)
    )
    texts = [
        " ".join(words),
        "  ".join(words).upper(),
        " ".join([*words[1:], "unheardof"]),
        " ".join(unrelated_words),
        "?!",
    ]
    identical, reformatted, small_edit, unrelated, no_terms = similarity_to_first(
        spark, texts, lexicon
    )
    assert identical == reformatted == 1 > small_edit > 0.5
    assert unrelated == no_terms == 0


def test_lexicon_too_large_to_broadcast_produces_same_signatures(
    corpus, lexicon, no_broadcasts, monkeypatch, capsys
):
    expected = bag(
        compute_signatures(corpus, lexicon), "doc_id", format_signatures("signatures")
    )
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 10)
    monkeypatch.setattr(
        fingerprints,
        "store",
        lambda df, *args, **kwargs: df.explain() or store(df, *args, **kwargs),
    )
    signatures_df = compute_signatures(corpus, lexicon)
    assert bag(signatures_df, "doc_id", format_signatures("signatures")) == expected
    signatures_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "Python" not in plan


def test_empty_input_produces_no_signatures(spark):
    empty_df = documents(spark, [])
    assert compute_signatures(empty_df, build_lexicon(empty_df)).count() == 0
