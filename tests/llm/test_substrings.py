import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from custlake.llm import suffix_trees
from custlake.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.helpers import bag, table, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, split_words


def brute_force_deduplicate(rows, width):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]

    def iter_windows(doc_id, words):
        return enumerate(
            zip(*[words[offset:] for offset in range(width)])
            if doc_id is not None
            else ()
        )

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, window in iter_windows(doc_id, words):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    result = Counter()
    for doc_id, words in tokenized_docs:
        removed_positions = {
            start + offset
            for start, window in iter_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
            for offset in range(width)
        }
        result[
            doc_id,
            len(words),
            len(removed_positions),
            *(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ),
        ] += 1
    return result


def collect_results(cleaned_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in cleaned_df.collect()
    )


@pytest.mark.parametrize(
    ("width", "vocabulary", "group_words"),
    [(13, 2, 100_000), (3, 30, 240), (1, 3000, 100)],
)
def test_span_removal_matches_brute_force(
    spark, no_broadcasts, width, vocabulary, group_words
):
    rng = random.Random(width)
    shared_words = generate_words(-1, 40, vocabulary)
    rows = []
    for doc_id in rng.sample(range(-150, 150), 150):
        words, start = generate_words(
            doc_id + 1000, rng.randrange(60), vocabulary
        ), rng.randrange(20)
        words[10:10] = shared_words[start : start + rng.randrange(30)]
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    cleaned_df = remove_repeated_spans(
        documents(spark, rows), width, pool_bytes=5000, group_words=group_words
    )
    assert collect_results(cleaned_df) == brute_force_deduplicate(rows, width)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d e\nf"),
        (2, "Title\n\nb c  d e\nx y"),
        (3, "d e x y A b c"),
        (4, "p q r p q r"),
    ]
    docs_df = documents(spark, rows)
    assert set(bag(find_repeated_spans(docs_df, 3), "doc_id", "start", "stop")) == {
        (2, 1, 5),
        (3, 0, 4),
    }
    expected = {**dict(rows), 2: "Title\n\nx y", 3: "A b c"}
    assert dict(remove_repeated_spans(docs_df, 3, counts=None).collect()) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_extends_prefixes_until_subtrees_fit_size_limit(
    spark, no_broadcasts, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(suffix_trees, "BROADCAST_PREFIXES", broadcast_limit)
    suffixes = [["the", "end", "now"]] * 300 + [
        ["the", f"w{n % 40}", f"w{n}"] for n in range(400)
    ]
    suffixes += [["rare", f"w{n}", "x"] for n in range(10)]
    suffixes_df = table(
        spark, "owner long, words array<string>", list(enumerate(suffixes))
    )
    partitioned_df = suffix_trees.partition_by_prefix(
        suffixes_df.withColumns({"passage": col("owner"), "start": lit(0)}), 3, 10
    )
    sizes_df = partitioned_df.groupBy("prefix").count()
    assert Counter(values(sizes_df, "count")) == {1: 300, 10: 41}


def test_deep_nodes_contain_only_duplicate_suffixes():
    suffixes = np.array(
        [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [7, 7, 7]]
    )
    leaves, nodes = suffix_trees.find_deep_nodes(suffixes)
    assert (leaves.tolist(), (nodes == nodes[0]).tolist()) == (
        [0, 2, 3, 4],
        [True, False, True, False],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *EDGE_CASE_ROWS,
            *[(9, EDGE_CASE_ROWS[5][1])] * 2,
            (9, "x"),
            (11, "x " + EDGE_CASE_ROWS[-1][1]),
        ],
        [],
    ],
)
def test_handles_edge_case_and_empty_tables(spark, rows):
    docs_df = documents(spark, rows, "row_hash", "bounds", "cut", "n_words")
    cleaned_df = remove_repeated_spans(docs_df, 4)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]
    assert collect_results(cleaned_df) == brute_force_deduplicate(rows, 4)
