import random
from collections import Counter, defaultdict
from statistics import pstdev

import pytest

from custlake.llm.packing import (
    AttentionCost,
    Piece,
    assign_pieces,
    pack_documents,
    assemble_sequences,
)
from custlake.llm.queries import TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_ids, generate_words

QUADRATIC_COST = AttentionCost(linear=1, quadratic=1)


def test_assigns_documents_by_lowest_sequence_cost_not_length():
    # The 2-token document joins the 4 + 3 sequence (cost 32) rather than the shorter 6-token one (cost 42).
    assert assign_pieces([2, 6, 3, 4], 10, QUADRATIC_COST) == [
        Piece(0, 0, 2, 1, 7),
        Piece(1, 0, 6, 0, 0),
        Piece(2, 0, 3, 1, 4),
        Piece(3, 0, 4, 1, 0),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    pieces = assign_pieces([23, 6, 6, 5], 10, QUADRATIC_COST)
    assert [(piece.document, piece.length) for piece in pieces] == [
        *[(0, 10), (0, 10), (0, 3)],
        *[(1, 6), (2, 6), (3, 4), (3, 1)],
    ]


def test_costs_are_more_balanced_than_sequential_packing():
    sizes = random.Random(1).choices(range(1, 400), k=2000)
    balanced_costs = Counter()
    sequential_costs = Counter()
    offset = 0
    for piece in assign_pieces(sizes, 2048, QUADRATIC_COST):
        balanced_costs[piece.sequence] += QUADRATIC_COST(piece.length)
    for size in sizes:
        sequential_costs[offset // 2048] += QUADRATIC_COST(size)
        offset += size
    assert len(balanced_costs) == -(-sum(sizes) // 2048)
    assert pstdev(balanced_costs.values()) < 0.1 * pstdev(sequential_costs.values())


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 70))) for doc_id in range(400)
    ]
    docs_df = documents(spark, rows, "pool", "ids", "start")
    pieces = sorted(
        pack_documents(docs_df, TOKENIZER, 1, capacity=128, pool_bytes=20_000).collect()
    )
    assert pieces == sorted(
        pack_documents(
            docs_df.repartition(5), TOKENIZER, 1, capacity=128, pool_bytes=20_000
        ).collect()
    )

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces:
        assert (piece.start, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {doc_id: [*library_ids(text), 1] for doc_id, text in rows}
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 128
    assert sequence_lengths.total() > 0.98 * 128 * len(sequence_lengths)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_and_empty_tables(spark, rows):
    pieces = pack_documents(
        documents(spark, rows), TOKENIZER, 1, pool_bytes=100_000
    ).collect()
    expected = Counter(
        (doc_id, token) for doc_id, text in rows for token in (*library_ids(text), 1)
    )
    assert (
        Counter((piece.doc_id, token) for piece in pieces for token in piece.ids)
        == expected
    )


@pytest.mark.parametrize(("text", "padding"), [("a b", 0), ("a b c", 3)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, text, padding):
    pieces_df = pack_documents(
        documents(spark, [(7, None), (8, text)]), TOKENIZER, 1, capacity=8
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9, capacity=8).collect()
    assert sequence.doc_ids == [8, 7]
    assert sequence.ids == [*library_ids(text), 1, 1, *[9] * padding]
