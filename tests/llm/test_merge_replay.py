import base64
import random
import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from custlake.llm.encoding import read_vocabulary
from custlake.llm.merge_replay import BYTE_LEVEL_PATTERN, MergeRanks, decode, encode
from custlake.llm.queries import MULTILINGUAL_RANKS
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_edge_case_texts


def build_tiktoken_encoder(vocabulary, pattern=BYTE_LEVEL_PATTERN):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def serialize_vocabulary(tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *tokens]
    return "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )


@pytest.mark.parametrize("pattern", [BYTE_LEVEL_PATTERN, r"\p{L}+ ?|\p{N}"])
def test_token_ids_match_tiktoken(pattern):
    vocabulary = read_vocabulary(MULTILINGUAL_RANKS)
    texts = generate_edge_case_texts(2000)
    ids = MergeRanks(vocabulary).encode(pa.array(texts), pattern)
    assert ids.to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary, pattern), texts)
    )


@pytest.mark.parametrize("pattern", [BYTE_LEVEL_PATTERN, r"(\p{L})+|('s)|\P{L}"])
def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(pattern):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    vocabulary = read_vocabulary(MULTILINGUAL_RANKS)
    texts = [f"{character}'s" for character in characters]
    ids = MergeRanks(vocabulary).encode(pa.array(texts), pattern).to_pylist()
    reference_encode = build_tiktoken_encoder(vocabulary, pattern)
    assert (
        sum(actual != reference_encode(text) for text, actual in zip(texts, ids)) == 0
    )


@pytest.mark.parametrize("seed", range(10))
def test_token_ids_match_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    vocabulary = serialize_vocabulary(rng.sample(tokens, 40))
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    ids = MergeRanks(vocabulary).encode(pa.array(texts), BYTE_LEVEL_PATTERN)
    assert ids.to_pylist() == list(map(build_tiktoken_encoder(vocabulary), texts))


def test_decode_rejects_only_out_of_vocabulary_ids():
    ranks = MergeRanks(serialize_vocabulary([b"ab"]))
    assert ranks.decode(pa.array([[256, 0xC3], None, []])).to_pylist() == [
        b"ab\xc3",
        b"",
        b"",
    ]
    with pytest.raises(IndexError):
        ranks.decode(pa.array([[257]]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_edge_case_and_empty_tables_round_trip(spark, rows):
    encoded_df = encode(
        documents(spark, rows, "ids", "decoded"), MULTILINGUAL_RANKS, share_bytes=1000
    )
    result = decode(encoded_df, MULTILINGUAL_RANKS).collect()
    reference_encode = build_tiktoken_encoder(read_vocabulary(MULTILINGUAL_RANKS))
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
