import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from custlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
    count_near_duplicates,
)
from custlake.llm.prefix_tree import SetIndex, find_similar_sets
from custlake.llm.queries import near_duplicate_groups
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, split_words

EDGE_CASE_DUPLICATES = [
    (9, EDGE_CASE_ROWS[5][1]),
    (10, EDGE_CASE_ROWS[6][1]),
    (11, EDGE_CASE_ROWS[-1][1] + " x"),
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_sets(rows, width):
    word_lists = [split_words((text or "").translate(ASCII_LOWER)) for _, text in rows]
    return [
        set(zip(*[words[offset:] for offset in range(min(width, len(words)))]))
        for words in word_lists
    ]


def find_similar_pairs(rows, width, threshold):
    """Return the index pairs of rows whose Jaccard similarity is at least the threshold."""
    sets = [
        (index, shingles)
        for index, shingles in enumerate(shingle_sets(rows, width))
        if shingles and rows[index][0] is not None
    ]
    min_similarity = Fraction(str(threshold))
    return [
        (left, right)
        for (left, a), (right, b) in combinations(sets, 2)
        if len(a & b) >= min_similarity * len(a | b)
    ]


def brute_force_clusters(rows, width, threshold):
    component = {doc_id: doc_id for doc_id, _ in rows}
    for pair in find_similar_pairs(rows, width, threshold):
        min_root, max_root = sorted(component[rows[index][0]] for index in pair)
        component = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in component.items()
        }
    return Counter(
        (doc_id, len(shingles), component[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets(rows, width))
    )


def generate_near_duplicates(seed, families, count):
    """Generate rows by randomly editing earlier texts, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(base_seed, 60, vocabulary=40) for base_seed in range(families)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            n_removed = rng.randrange(2)
            n_added = rng.randrange(2)
            words[position : position + n_removed] = rng.choices(
                ["w1", "W1", "é", "É"], k=n_added
            )
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_pairs_match_brute_force(threshold):
    rng = random.Random(1)
    sets = [set(rng.sample(range(0, 200, 17), rng.randint(1, 11))) for _ in range(300)]
    set_index = SetIndex(
        np.concatenate(list(map(sorted, sets))), np.cumsum([0, *map(len, sets)])
    )
    matches = find_similar_sets(
        set_index, np.arange(200), np.arange(100, 300), threshold
    )
    assert sorted(
        (left, right) for left, neighbors in matches for right in neighbors
    ) == [
        (left, right)
        for left in range(200)
        for right in range(100, 300)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(4, 0.85, 500_000), (2, 0.8, 3000)]
)
def test_duplicate_groups_match_brute_force(
    spark, no_broadcasts, width, threshold, block_shingles
):
    rows = generate_near_duplicates(width, families=5, count=300)
    groups_df = find_duplicate_groups(
        documents(spark, rows), width, threshold, 10_000, block_shingles
    )
    assert bag(groups_df) == brute_force_clusters(rows, width, threshold)


def test_each_similar_pair_is_counted_once(spark):
    rows = (
        generate_near_duplicates(1, families=3, count=200)
        + EDGE_CASE_ROWS[:-1]
        + EDGE_CASE_DUPLICATES[:-1]
    )
    degrees = Counter(
        index for pair in find_similar_pairs(rows, 2, 0.7) for index in pair
    )
    counts_df = count_near_duplicates(
        documents(spark, rows), 2, 0.7, block_shingles=4000
    )
    assert bag(counts_df) == Counter(
        (doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)
    )


def test_query_returns_group_and_link_count_per_row(spark, tmp_path):
    rows = (
        generate_near_duplicates(2, families=3, count=60)
        + EDGE_CASE_ROWS[:-1]
        + EDGE_CASE_DUPLICATES[:-1]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = near_duplicate_groups(spark, str(tmp_path))
    degrees = Counter(
        index for pair in find_similar_pairs(rows, 4, 0.85) for index in pair
    )
    assert bag(result_df, "doc_id", "n_links") == Counter(
        (row[0], degrees[index]) for index, row in enumerate(rows)
    )
    assert bag(result_df.drop("n_links")) == brute_force_clusters(rows, 4, 0.85)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = generate_words(1, 23)
    texts = [
        " ".join(words),
        "\n".join(words[:20]),
        " ".join(words[4:]),
        "A b",
        " a\tB ",
        "a b c",
        "É",
        "é",
        "",
        "",
    ]
    assert sorted(
        bag(find_duplicate_groups(documents(spark, list(enumerate(texts))), 4, 0.85))
    ) == [
        *[(0, 20, 0), (1, 17, 0), (2, 16, 2)],
        *[(3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 6), (7, 1, 7), (8, 0, 8), (9, 0, 9)],
    ]


def test_handles_large_groups_of_exact_and_near_duplicates(spark, no_broadcasts):
    exact_text = " ".join(generate_words(1, 30))
    near_text = " ".join(generate_words(2, 30))
    rows = [
        (doc_id, exact_text if doc_id % 2 else f"{near_text} {doc_id}")
        for doc_id in range(6000)
    ]
    groups_df = find_duplicate_groups(documents(spark, rows), pool_bytes=200_000)
    assert bag(groups_df, "component_id") == {(0,): 3000, (1,): 3000}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS + EDGE_CASE_DUPLICATES, []])
def test_handles_edge_case_and_empty_tables(spark, rows):
    docs_df = documents(spark, rows, "component_id", "row_hash", "pool")
    assert bag(find_duplicate_groups(docs_df)) == brute_force_clusters(rows, 5, 0.8)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert bag(deduplicated_df, "doc_id", "text") == Counter(
        {row for row in rows if row[0] not in (9, 11)}
    )
