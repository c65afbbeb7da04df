from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from custlake.llm import token_counts
from custlake.llm.encoding import read_vocabulary
from custlake.llm.queries import TOKENIZER
from custlake.llm.token_counts import compose_prefixes, count_block_tokens, count_tokens
from custlake.llm.transducer import Transducer
from tests.helpers import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    tokenizer,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def transducer():
    return Transducer(read_vocabulary(TOKENIZER))


def assert_counts(transducer, texts, chunk_length=128):
    counts = count_block_tokens(transducer, pa.array(texts, pa.string()), chunk_length)
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


@pytest.mark.parametrize("chunk_length", [1, 7, 128])
def test_counts_are_independent_of_chunk_boundaries(transducer, chunk_length):
    assert_counts(transducer, generate_edge_case_texts(1500), chunk_length)


def test_counts_repetitive_texts_where_states_never_converge(transducer):
    assert_counts(
        transducer,
        ["a" * 5001, "x" + "=" * 3000 + "-" * 999, " " * 700, "\n" * 901, "ab" * 2000],
        31,
    )


def test_counts_concatenated_random_tokens(transducer):
    ids = np.random.default_rng(1).integers(0, 50_257, (1000, 6)).tolist()
    assert_counts(
        transducer, [text.replace(" ", "") for text in tokenizer().decode_batch(ids)]
    )


def test_counting_resumes_after_state_cache_eviction(transducer, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_STATES", 10)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 50)
    assert_counts(transducer, ["".join(generate_edge_case_texts(100))], 5)


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(2)
    exit_states = rng.integers(0, 3, (37, 3))
    counts = rng.integers(-2, 9, (37, 3))
    states = np.arange(3)
    totals = np.zeros(3, int)
    expected = []
    for chunk_exit_states, chunk_counts in zip(exit_states, counts):
        states, totals = chunk_exit_states[states], totals + chunk_counts[states]
        expected.append([states, totals])
    assert np.array_equal(
        np.stack(compose_prefixes(exit_states, counts), axis=1), expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(read_vocabulary("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_and_empty_tables(spark, rows):
    counts_df = count_tokens(documents(spark, rows, "n_tokens", "result"), TOKENIZER)
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "result"]
    assert bag(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(library_ids(text))) for doc_id, text in rows
    )
