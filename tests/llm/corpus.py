"""Small test corpora. All texts are synthetic."""

import random
import re
from functools import cache

from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer

from custlake.llm.encoding import read_vocabulary
from custlake.llm.queries import TOKENIZER
from tests.helpers import table

# Fragments that tend to expose bugs in token splitting and merging.
TEXT_FRAGMENTS = [
    *[
        "a",
        "aa",
        "the",
        "ing",
        "l",
        "e",
        "é",
        "ß",
        "中文",
        "😀",
        "12",
        "0",
        "!",
        "=",
        "-",
        ".",
        ",",
    ],
    *[" ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "\x00"],
    *["'", "'s", "'re", "'l", "<|endoftext|>", "<|end", "<", "|>"],
]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def generate_edge_case_texts(count, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    ]


# Nulls, blanks, very long texts and words, duplicate rows, and duplicate, null or extreme IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One plain sentence, and it's short."),
    (4, "One plain sentence, and it's short."),
    (4, "Another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "Grüße 中文 😀 <|endoftext|> 42"),
    (2**63 - 1, "a" * 30_001),
    (5, " ".join(generate_words(5, 200_000))),
]


def documents(spark, rows, *conflicting_columns):
    """Build a DataFrame of IDs and texts, with extra array columns for testing column name collisions."""
    docs = table(spark, "doc_id long, text string", rows).repartition(2)
    return docs.withColumns({name: array(lit(name)) for name in conflicting_columns})


@cache
def tokenizer():
    return Tokenizer.from_str(read_vocabulary(TOKENIZER))


@cache
def library_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids
